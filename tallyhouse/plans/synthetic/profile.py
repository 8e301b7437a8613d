"""Statistical profile of the source tables, used to generate lookalike data.

The profile holds coarsely bucketed counts and texts common to many users: no ids, names, exact timestamps or
private text. The texts stay in Spark; the size of everything else is bounded by the date range, not the row count.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_diff,
    floor,
    hour,
    length,
    log2,
    try_divide,
    weekday,
    when,
)

from tallyhouse.functions.dates import (
    truncate_to_day,
    interval_to_seconds,
    truncate_to_month,
)
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.skew import lookup
from tallyhouse.operators.tallies import registrations, tally
from tallyhouse.schemas import ENTITIES, LIST, TODO, Entity
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_before

# Privacy threshold: a text is reused only if at least this many users wrote it. All others become synthetic text.
MIN_DISTINCT_AUTHORS = 5


@dataclass(frozen=True)
class DataProfile:
    kinds: DataFrame
    """User segments: the number of ``users`` per ``cohort_month``, ``todos`` bucket and ``lifetime_days`` bucket.

    ``lists``, ``visits``, ``finished_share``, ``guest_share`` (todos on other users' lists) and ``favourite_share``
    (the share of the remaining todos on the user's most used list) are averaged over the ``todos`` bucket.
    """
    titles: DataFrame
    descriptions: DataFrame
    """Like ``titles``: a zero-based ``slot`` per source row, with its ``text`` if common and within the max length."""
    hours: dict[int, int]
    weekdays: dict[int, int]
    finish_delays: dict[int, int]
    """Histogram of finished todos by the log2 of their completion time in seconds."""
    shared_lists: dict[int, int]
    """Histogram of lists by the bucketed count of todos created by users other than the owner."""


def fit_profile(spark: SparkSession, source: Source, today: date) -> DataProfile:
    users, lists, todos = (
        read_before(spark, source, entity, today) for entity in ENTITIES
    )
    owners = lists.select(
        col("id").alias("list_id"), col("creator_id").alias("owner_id")
    )
    guest_todos = when(col("owner_id") != col("user_id"), col("todos")).otherwise(0)
    counts_with_owner = lookup(materialize(tally(todos)), owners, ["list_id"])
    todo_counts = materialize(counts_with_owner.withColumn("guest_todos", guest_todos))
    delay = interval_to_seconds(col("finished_at") - col("created_at"))
    shared_lists = (
        todo_counts.filter(col("guest_todos") > 0)
        .groupBy("list_id")
        .agg(F.sum("guest_todos").alias("todos"))
    )
    field_builders = {
        "kinds": lambda: materialize(_build_user_segments(users, lists, todo_counts)),
        "titles": lambda: _build_text_pool(lists, LIST),
        "descriptions": lambda: _build_text_pool(todos, TODO),
        "hours": lambda: _collect_histogram(todos, hour("created_at")),
        "weekdays": lambda: _collect_histogram(
            todos, weekday(truncate_to_day("created_at"))
        ),
        "finish_delays": lambda: _collect_histogram(
            todos.filter(col("is_finished") & (delay >= 1)), floor(log2(delay))
        ),
        "shared_lists": lambda: _collect_histogram(
            shared_lists, to_size_bucket(col("todos"))
        ),
    }
    return DataProfile(
        **dict(
            zip(
                field_builders,
                run_concurrently(spark, lambda build: build(), field_builders.values()),
            )
        )
    )


def to_size_bucket(count: Column) -> Column:
    """Round a count to a log-scale bucket (0, 1, 2, 3, 4, 6, 8, 11, 16, ...), with two buckets per doubling."""
    return (
        when(count > 0, F.round(F.pow(2.0, F.round(2 * log2(count)) / 2)))
        .otherwise(0)
        .cast("bigint")
    )


def _build_user_segments(
    users: DataFrame, lists: DataFrame, todo_counts: DataFrame
) -> DataFrame:
    user_activity = todo_counts.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("todos", "finished", "guest_todos")),
        count_distinct("date").alias("visits"),
        F.max("date").alias("last_date"),
    )
    list_counts = lists.groupBy(col("creator_id").alias("user_id")).agg(
        F.count("*").alias("lists")
    )
    favorite_todo_counts = (
        todo_counts.groupBy("user_id", "list_id")
        .agg(F.sum(col("todos") - col("guest_todos")).alias("own_todos"))
        .groupBy("user_id")
        .agg(F.max("own_todos").alias("favourite_todos"))
    )
    sum_columns = (
        "todos",
        "finished",
        "guest_todos",
        "favourite_todos",
        "visits",
        "lists",
    )
    segments = (
        registrations(users)
        .join(user_activity, "user_id", "left")
        .join(list_counts, "user_id", "left")
        .join(favorite_todo_counts, "user_id", "left")
        .fillna(0)
        .groupBy(
            truncate_to_month("registration_dt").alias("cohort_month"),
            to_size_bucket(col("todos")).alias("todo_class"),
            to_size_bucket(
                date_diff("last_date", truncate_to_day("registration_dt"))
            ).alias("lifetime_days"),
        )
        .agg(
            F.count("*").alias("users"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    bucket_averages = segments.groupBy("todo_class").agg(
        (F.sum("lists") / F.sum("users")).alias("lists"),
        (F.sum("visits") / F.sum("users")).alias("visits"),
        try_divide(F.sum("finished"), F.sum("todos")).alias("finished_share"),
        try_divide(F.sum("guest_todos"), F.sum("todos")).alias("guest_share"),
        try_divide(
            F.sum("favourite_todos"), F.sum("todos") - F.sum("guest_todos")
        ).alias("favourite_share"),
    )
    return (
        segments.drop(*sum_columns)
        .join(bucket_averages, "todo_class")
        .withColumnRenamed("todo_class", "todos")
    )


def _build_text_pool(df: DataFrame, entity: Entity) -> DataFrame:
    text_column = entity.label
    author_counts = df.groupBy(text_column).agg(
        count_distinct("creator_id").alias("writers")
    )
    common_texts = author_counts.filter(
        (col("writers") >= MIN_DISTINCT_AUTHORS)
        & (length(text_column) <= entity.max_lengths[text_column])
    )
    texts = lookup(
        df.select("id", text_column),
        materialize(common_texts.select(text_column, col(text_column).alias("text"))),
        [text_column],
    )
    return number_rows(texts.drop(text_column), "id", "slot").drop("id")


def _collect_histogram(df: DataFrame, low_cardinality_key: Column) -> dict[int, int]:
    return dict(sorted(df.groupBy(low_cardinality_key).count().collect()))
