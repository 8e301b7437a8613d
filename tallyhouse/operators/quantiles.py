"""Exact quantiles per group, without sorting a group in one task."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from tallyhouse.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    bin_width: float,
) -> DataFrame:
    """Return each group's ``count``, ``mean`` and, for each named probability q, the value at rank ceil(q * count).

    A per-group histogram locates the bin that contains each target rank, and only the distinct values
    in those bins are sorted. ``bin_width`` trades the number of bins against the values per bin; it
    does not affect the result. The group and value columns must not contain nulls.
    """
    value_counts = materialize(
        df.groupBy(group_col, value_col).agg(count("*").alias("copies"))
    )
    value_counts = value_counts.withColumn("bin", floor(col(value_col) / bin_width))
    group_window = Window.partitionBy(group_col)
    bins = (
        value_counts.groupBy(group_col, "bin")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(col(value_col) * col("copies")).alias("total"),
        )
        .select(
            group_col,
            "bin",
            "size",
            (F.sum("size").over(group_window.orderBy("bin")) - col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("count"),
            (
                F.sum("total").over(group_window) / F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )

    def reaches_quantile(rank: Column, q: Fraction) -> Column:
        return rank * q.denominator >= col("count") * q.numerator

    is_target_bin = lit(False)
    for q in probabilities.values():
        is_target_bin |= ~reaches_quantile(col("below"), q) & reaches_quantile(
            col("below") + col("size"), q
        )
    rank = col("below") + F.sum("copies").over(
        Window.partitionBy(group_col, "bin").orderBy(value_col)
    )
    quantiles = (
        F.min(when(reaches_quantile(col("position"), q), col(value_col))).alias(name)
        for name, q in probabilities.items()
    )
    return (
        value_counts.join(bins.filter(is_target_bin), [group_col, "bin"])
        .withColumn("position", rank)
        .groupBy(group_col)
        .agg(F.max("count").alias("count"), F.max("mean").alias("mean"), *quantiles)
    )
