"""User activity metrics. A user is active on each calendar day on which they create a todo.

``active_days`` returns at most one row per user per day, however many todos they created. Windows and
joins keyed by user are therefore safe from skew on its result, unlike on the raw todos.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tallyhouse.defaults import FIRST_WEEK_DAYS
from tallyhouse.functions.dates import truncate_to_day, subtract_days


def active_days(todos: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``date`` pairs with activity."""
    return todos.select(
        col("creator_id").alias("user_id"), truncate_to_day("created_at").alias("date")
    ).distinct()


def count_todos_per_day(todos: DataFrame) -> DataFrame:
    """Return the ``todo_count`` for each ``user_id`` and active ``date``."""
    by_user_and_day = todos.groupBy(
        col("creator_id").alias("user_id"), truncate_to_day("created_at").alias("date")
    )
    return by_user_and_day.agg(count("*").alias("todo_count"))


def get_last_active_dates(todos: DataFrame) -> DataFrame:
    """Return the ``last_active_date`` for each ``user_id``."""
    by_user = todos.groupBy(col("creator_id").alias("user_id"))
    return by_user.agg(F.max(truncate_to_day("created_at")).alias("last_active_date"))


def has_churned(last_active_date: Column, today: date, inactive_days: int) -> Column:
    """Return whether the user had no activity in the last ``inactive_days`` days, or null if never active."""
    return last_active_date < subtract_days(today, inactive_days)


def is_in_first_week(day: Column, registration_date: Column) -> Column:
    return date_diff(day, registration_date).between(0, FIRST_WEEK_DAYS - 1)


def with_activity_gaps(active_days: DataFrame) -> DataFrame:
    """Add the user's ``previous_date`` and the ``gap_days`` since then. Both are null on their first active day."""
    previous_date = lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    return active_days.withColumn("previous_date", previous_date).withColumn(
        "gap_days", date_diff("date", "previous_date")
    )


def compute_active_user_deltas(
    active_days: DataFrame, window_lengths: Mapping[str, int]
) -> DataFrame:
    """Compute the change in each rolling distinct user count on each ``date``.

    ``window_lengths`` maps metric names to lengths in days; ``newcomers`` counts first-time users.
    Running totals of the result are exact distinct counts. An active day counts a user until its
    window expires, starting no earlier than the end of their previous window, so it needs only one
    increment and one decrement instead of a row for every day in the window.
    """
    max_window_days = max(window_lengths.values())
    capped_gap = when(col("gap_days") > max_window_days, max_window_days).otherwise(
        col("gap_days")
    )
    gap_counts = (
        with_activity_gaps(active_days)
        .groupBy("date", capped_gap.alias("gap_days"))
        .agg(count("*").alias("users"))
    )

    def build_delta(metric: str, offset_days: Column, user_delta: Column) -> Column:
        return struct(
            lit(metric).alias("count"),
            date_add("date", offset_days).alias("date"),
            user_delta.alias("users"),
        )

    deltas = [
        build_delta(
            "newcomers",
            lit(0),
            when(col("gap_days").isNull(), col("users")).otherwise(0),
        )
    ]
    for metric, window_days in window_lengths.items():
        deltas.append(
            build_delta(
                metric, greatest(window_days - col("gap_days"), lit(0)), col("users")
            )
        )
        deltas.append(build_delta(metric, lit(window_days), -col("users")))
    totals = (
        F.sum(when(col("count") == metric, col("users")).otherwise(0)).alias(metric)
        for metric in [*window_lengths, "newcomers"]
    )
    return gap_counts.select(inline(array(*deltas))).groupBy("date").agg(*totals)
