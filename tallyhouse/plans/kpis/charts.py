"""Daily time series for the dashboard charts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.defaults import LAUNCH_DATE, TODAY
from tallyhouse.functions.dates import truncate_to_day, subtract_days
from tallyhouse.operators.activity import active_days
from tallyhouse.operators.calendars import compute_daily_totals, running_total_by_date
from tallyhouse.plans.kpis.activity import read_activity
from tallyhouse.schemas import TODO
from tallyhouse.sources.tables import Source, read_before

CHART_DAYS = 30


def active_users_series(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    days: int = CHART_DAYS,
    mart: str | None = None
) -> DataFrame:
    """Count active users on each of the last ``days`` days, filling days without activity with 0."""
    activity = read_activity(spark, source, mart, today, days)
    user_days = active_days(activity).select("date", lit(1).alias("active_users"))
    return compute_daily_totals(
        user_days, subtract_days(today, days), subtract_days(today, 1)
    )


def tasks_by_name_series(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = CHART_DAYS
) -> DataFrame:
    """Count the todos created on each of the last ``days`` days, grouped by exact description."""
    todos = read_before(spark, source, TODO, today, days)
    return todos.groupBy(
        truncate_to_day("created_at").alias("date"), "description"
    ).agg(count("*").alias("tasks"))


def open_backlog_series(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = LAUNCH_DATE,
    today: date = TODAY
) -> DataFrame:
    """Count the todos opened, closed and still open on each day from ``first_day`` to yesterday.

    Only ``is_finished`` determines whether a todo is closed. If ``finished_at`` is null or precedes
    ``created_at``, the todo counts as closed on the day it was opened.
    """
    closed_date = when(
        col("is_finished"),
        greatest(truncate_to_day("created_at"), truncate_to_day("finished_at")),
    )
    interval_counts = (
        read_before(spark, source, TODO, today)
        .groupBy(
            truncate_to_day("created_at").alias("opened"), closed_date.alias("closed")
        )
        .agg(count("*").alias("todos"))
    )
    events = interval_counts.unpivot(
        "todos", ["opened", "closed"], "event", "date"
    ).select(
        "date",
        *(
            when(col("event") == event, col("todos")).alias(event)
            for event in ("opened", "closed")
        )
    )
    return (
        compute_daily_totals(events, first_day, subtract_days(today, 1))
        .withColumn("backlog", running_total_by_date(col("opened") - col("closed")))
        .filter(col("date") >= first_day)
    )
