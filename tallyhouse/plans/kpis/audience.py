"""Audience KPIs: active, churned and returned users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    try_divide,
    when,
)

from tallyhouse.defaults import ACTIVE_DAYS, TODAY
from tallyhouse.functions.dates import truncate_to_day, subtract_days
from tallyhouse.operators.activity import has_churned, get_last_active_dates
from tallyhouse.plans.kpis.activity import read_activity
from tallyhouse.sources.tables import Source


def dau(
    spark: SparkSession, source: Source, *, today: date = TODAY, mart: str | None = None
) -> DataFrame:
    """Count daily active users: those who created a todo yesterday."""
    activity = read_activity(spark, source, mart, today, days=1)
    return activity.agg(
        lit(subtract_days(today, 1)).alias("date"),
        count_distinct("creator_id").alias("dau"),
    )


def mau(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    days: int = ACTIVE_DAYS,
    mart: str | None = None
) -> DataFrame:
    """Count monthly active users: those who created a todo in the ``days`` days ending yesterday."""
    activity = read_activity(spark, source, mart, today, days)
    return activity.agg(
        lit(subtract_days(today, days)).alias("first_date"),
        lit(subtract_days(today, 1)).alias("last_date"),
        count_distinct("creator_id").alias("mau"),
    )


def stickiness(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    days: int = ACTIVE_DAYS,
    mart: str | None = None
) -> DataFrame:
    """Compute the DAU/MAU ratio, which is null if there are no monthly active users."""
    activity = read_activity(spark, source, mart, today, days)
    was_active_yesterday = col("last_active_date") == subtract_days(today, 1)
    counts = get_last_active_dates(activity).agg(
        count_if(was_active_yesterday).alias("dau"), count("*").alias("mau")
    )
    return counts.withColumn("stickiness", try_divide("dau", "mau"))


def churned_users(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    days: int = ACTIVE_DAYS,
    mart: str | None = None
) -> DataFrame:
    """Return previously active users with no activity in the last ``days`` days, and their last active date."""
    users = get_last_active_dates(read_activity(spark, source, mart, today))
    return users.filter(has_churned(col("last_active_date"), today, days))


def returned_users(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    days: int = ACTIVE_DAYS,
    mart: str | None = None
) -> DataFrame:
    """Return users who reactivated in the last ``days`` days after at least ``days`` days of inactivity."""
    user_metrics = compute_user_metrics(
        read_activity(spark, source, mart, today), today, days
    )
    return user_metrics.filter("returned").select(
        "user_id", col("first_recent_date").alias("return_date"), "gap_days"
    )


def compute_user_metrics(activity: DataFrame, today: date, days: int) -> DataFrame:
    """Compute the per-user metrics for the KPIs in a single aggregation of the activity before today.

    The reporting period is as long as the inactivity gap that defines a return, so only a user's first
    active day in the period can be a return. No window function is therefore needed.
    """
    activity_date = truncate_to_day("created_at")
    is_recent = activity_date >= subtract_days(today, days)
    first_recent_date = F.min(when(is_recent, activity_date))
    by_user = activity.groupBy(col("creator_id").alias("user_id"))
    return by_user.agg(
        F.sum("todos").alias("todos"),
        F.sum("finished").alias("finished"),
        F.max(activity_date).alias("last_active_date"),
        first_recent_date.alias("first_recent_date"),
        date_diff(first_recent_date, F.max(when(~is_recent, activity_date))).alias(
            "gap_days"
        ),
    ).withColumn("returned", col("gap_days") > days)
