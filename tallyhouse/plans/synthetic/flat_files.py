"""Generate synthetic CSV files from a template of independent columns."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import SEED, TODAY
from tallyhouse.functions import identities
from tallyhouse.functions.dates import EPOCH
from tallyhouse.functions.draws import Dice
from tallyhouse.plans.synthetic.records import new_ids, require_parents, size_of
from tallyhouse.schemas import LIST, USER
from tallyhouse.sources.csv import read_csv, write_csv
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import Source

RowTemplate = Mapping[str, Callable[[Dice, str], Column]]
"""Ordered mapping of column names to functions that build the column from a random generator and that name."""

EARLIEST_DATE = date(2000, 1, 1)


def row_id(dice: Dice, name: str) -> Column:
    return col("id")


def epoch_time(dice: Dice, name: str) -> Column:
    min_seconds, max_seconds = (
        int((day - EPOCH).total_seconds()) for day in (EARLIEST_DATE, TODAY)
    )
    return min_seconds + dice.below(name, max_seconds - min_seconds + 1)


USER_TEMPLATE: RowTemplate = {
    "id": row_id,
    "name": identities.full_name,
    "email": lambda dice, name: identities.email(dice, name, col("id")),
    "password": identities.password,
    "registration_dt": epoch_time,
    "last_login_dt": epoch_time,
    "is_admin": lambda dice, name: dice.chance(name, 0.5),
}


def build_list_template(users: int) -> RowTemplate:
    """Build a list template whose ``creator_id`` references a generated user file with ``users`` rows."""
    return {
        "id": row_id,
        "title": identities.full_name,
        "created_at": epoch_time,
        "creator_id": lambda dice, name: 1 + dice.below(name, users),
    }


def generate_csv(
    spark: SparkSession,
    template: RowTemplate,
    count: int,
    target: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Write ``count`` rows from a template to a CSV folder, overwriting previous output, and read them back."""
    target = target or create_scratch_folder(spark, "csv")
    dice = Dice(seed, "csv")
    df = new_ids(spark, count).select(
        *(
            build_column(dice, name).alias(name)
            for name, build_column in template.items()
        )
    )
    write_csv(df, target)
    return read_csv(spark, target, df.schema)


def generate_user_csv(
    spark: SparkSession,
    source: Source | None = None,
    target: str | None = None,
    *,
    users: int | None = None,
    template: RowTemplate | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write synthetic users to a CSV folder. The row count defaults to the source's user count."""
    return generate_csv(
        spark,
        template or USER_TEMPLATE,
        size_of(spark, source, USER, users),
        target,
        seed=seed,
    )


def generate_list_csv(
    spark: SparkSession,
    source: Source | None = None,
    target: str | None = None,
    *,
    users: int | None = None,
    lists: int | None = None,
    template: RowTemplate | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write a CSV folder of synthetic lists for a user file of ``users`` rows. Both counts default to the source's."""
    lists = size_of(spark, source, LIST, lists)
    if template is None:
        users = size_of(spark, source, USER, users)
        require_parents(lists, users=users)
        template = build_list_template(users)
    return generate_csv(spark, template, lists, target, seed=seed)
