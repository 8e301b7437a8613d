"""Adoption KPIs: new registrations and new user activation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.defaults import ACTIVATION_DAYS, FIRST_WEEK_DAYS, TODAY
from tallyhouse.functions.dates import truncate_to_day, subtract_days
from tallyhouse.operators.activity import active_days, is_in_first_week
from tallyhouse.plans.kpis.activity import read_activity
from tallyhouse.schemas import USER
from tallyhouse.sources.tables import Source, read_before

NEW_USER_DAYS = 7
COHORT_DAYS = 37


def new_registrations(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    days: int = NEW_USER_DAYS
) -> DataFrame:
    """Count the users who registered in the ``days`` days ending yesterday."""
    users = read_before(spark, source, USER, today, days)
    return users.agg(
        lit(subtract_days(today, days)).alias("first_date"),
        lit(subtract_days(today, 1)).alias("last_date"),
        count("*").alias("new_users"),
    )


def new_user_4oo7(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    cohort_days: int = COHORT_DAYS,
    mart: str | None = None
) -> DataFrame:
    """Flag new users as activated if they were active on at least four of their first seven days.

    The cohort registered between ``cohort_days`` and seven days ago, so every user has a complete first week.
    """
    cohort = (
        read_before(spark, source, USER, today, cohort_days)
        .select(
            col("id").alias("user_id"),
            truncate_to_day("registration_dt").alias("registration_date"),
        )
        .filter(col("registration_date") <= subtract_days(today, FIRST_WEEK_DAYS))
    )
    activity = read_activity(spark, source, mart, today, cohort_days)
    return (
        cohort.join(active_days(activity), "user_id", "left")
        .groupBy("user_id", "registration_date")
        .agg(
            count_if(is_in_first_week(col("date"), col("registration_date"))).alias(
                "active_days"
            )
        )
        .withColumn("activated", col("active_days") >= ACTIVATION_DAYS)
    )
