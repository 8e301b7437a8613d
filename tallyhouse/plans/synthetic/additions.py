"""Generate additional synthetic rows that are consistent with the existing tables.

Each job generates ``count`` rows (by default, the table's row count), with ids continuing from the table's maximum id.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    least,
    lit,
    make_dt_interval,
    regexp_extract_all,
    try_add,
)

from tallyhouse.defaults import SEED, TODAY
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.draws import Dice
from tallyhouse.operators.numbering import number_rows
from tallyhouse.plans.synthetic import records
from tallyhouse.schemas import LIST, TODO, USER
from tallyhouse.sources.tables import Source, read_table


def gen_users(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate users that can be appended to the existing table without violating a constraint.

    Names and emails include the id and a series tag, such as ``.s1.``, that no existing user has. This
    guarantees uniqueness without joining the new rows to the existing ones.
    """
    existing_users = read_table(spark, source, "app_users")
    suffix = concat_ws(".", lit(f"s{_find_lowest_unused_series(existing_users)}"), "id")
    return records.make_users(
        _generate_next_ids(existing_users, count), seed, today, suffix
    )


def gen_lists(
    spark: SparkSession, source: Source, *, count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate lists for existing users, each created between its owner's registration and last login."""
    ids = _generate_next_ids(read_table(spark, source, "app_lists"), count)
    users = read_table(spark, source, "app_users").select(
        "id", "registration_dt", "last_login_dt"
    )
    return records.make_lists(
        _join_random_parent(ids, users, "creator_id", Dice(seed, LIST.name)), seed
    )


def gen_todos(
    spark: SparkSession, source: Source, *, count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate todos for random existing users and lists, dated between list creation and the user's last login."""
    ids = _generate_next_ids(read_table(spark, source, "app_todos"), count)
    users = read_table(spark, source, "app_users").select("id", "last_login_dt")
    lists = read_table(spark, source, "app_lists").select(
        "id", col("created_at").alias("list_created_at")
    )
    rng = Dice(seed, TODO.name)
    return records.make_todos(
        _join_random_parent(
            _join_random_parent(ids, users, "creator_id", rng), lists, "list_id", rng
        ),
        seed,
    )


def gen_capped_last_login(
    spark: SparkSession,
    source: Source,
    *,
    min_days: int = 0,
    max_days: int = 365,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate a last login per user, ``[min_days, max_days)`` days after registration and capped at ``today``."""
    if min_days >= max_days:
        raise ValueError(f"the range from {min_days} to {max_days} days is empty")
    offset = min_days + Dice(seed, USER.name).below("login_offset", max_days - min_days)
    users = read_table(spark, source, "app_users").select(
        col("id").alias("user_id"),
        "registration_dt",
        offset.cast("int").alias("offset_days"),
    )
    last_login = col("registration_dt") + make_dt_interval("offset_days")
    return users.withColumn(
        "last_login_dt", least(last_login, timestamp_ntz_literal(today))
    )


def _find_lowest_unused_series(users: DataFrame) -> int:
    series_matches = regexp_extract_all(
        concat_ws(" ", *USER.unique), lit(r"\.s([0-9]+)(?=\.)")
    )
    used_series = users.select(explode(series_matches).alias("series")).union(
        users.sparkSession.range(1).select(lit("0"))
    )
    candidates = used_series.select(
        try_add(col("series").try_cast("bigint"), lit(1)).cast("string").alias("series")
    )
    return (
        candidates.subtract(used_series)
        .agg(F.min(col("series").cast("bigint")))
        .first()[0]
    )


def _generate_next_ids(existing_df: DataFrame, count: int | None) -> DataFrame:
    row_count, max_id = existing_df.agg(F.count("*"), F.max("id")).first()
    return records.new_ids(
        existing_df.sparkSession,
        row_count if count is None else count,
        after=max_id or 0,
    )


def _join_random_parent(
    df: DataFrame, parents: DataFrame, foreign_key: str, rng: Dice
) -> DataFrame:
    """Join each row to a random parent, whose id becomes ``foreign_key``. Sampling is uniform despite id gaps."""
    indexed_parents = number_rows(parents, "id", "slot").withColumnRenamed(
        "id", foreign_key
    )
    parent_count = indexed_parents.count()
    if not parent_count and not df.isEmpty():
        raise ValueError(f"there is nothing stored for {foreign_key} to refer to")
    return (
        df.withColumn("slot", rng.below(foreign_key, max(parent_count, 1)))
        .join(indexed_parents, "slot")
        .drop("slot")
    )
