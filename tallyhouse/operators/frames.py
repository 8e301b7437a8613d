"""Helpers for combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, without a join."""
    unioned_df = stack(aggregates)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
