"""Cohort analysis: retention, activation, onboarding and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    lit,
    product,
    sequence,
    trunc,
    when,
)

from tallyhouse.defaults import ACTIVATION_DAYS, ACTIVE_DAYS, FIRST_WEEK_DAYS, TODAY
from tallyhouse.functions.dates import (
    is_before_day,
    truncate_to_day,
    subtract_days,
    to_month_index,
    truncate_to_month,
)
from tallyhouse.operators.activity import active_days, has_churned, is_in_first_week
from tallyhouse.operators.skew import lookup
from tallyhouse.operators.tallies import registrations
from tallyhouse.schemas import LIST, TODO, USER
from tallyhouse.sources.tables import Source, read_before


def cohort_retention(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute the retention triangle: the share of each monthly cohort that is active in each month since registration."""
    user_cohorts = read_before(spark, source, USER, today).select(
        col("id").alias("creator_id"),
        truncate_to_month("registration_dt").alias("cohort_month"),
    )
    activity = read_before(spark, source, TODO, today).select(
        "creator_id", truncate_to_month("created_at").alias("month")
    )
    active_counts = (
        activity.distinct()
        .join(user_cohorts, "creator_id")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"))
    )
    yesterday = subtract_days(today, 1)
    max_offset = yesterday.year * 12 + yesterday.month - to_month_index("cohort_month")
    cohort_grid = (
        user_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_users"))
        .withColumn("month_offset", explode(sequence(lit(0), max_offset)))
        .withColumn("month", add_months("cohort_month", "month_offset"))
    )
    return (
        cohort_grid.join(active_counts, ["cohort_month", "month"], "left")
        .fillna(0, "active_users")
        .select("cohort_month", "month_offset", "cohort_users", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def activation_by_cohort(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute activation (active on at least 4 of the first 7 days) per weekly cohort, and churn by activation status."""
    eligible_users = read_before(
        spark, source, USER, subtract_days(today, FIRST_WEEK_DAYS - 1)
    ).select(
        col("id").alias("user_id"),
        truncate_to_day("registration_dt").alias("registration_date"),
    )
    first_week_active_days = count_if(
        is_in_first_week(col("date"), col("registration_date"))
    )
    user_status = (
        eligible_users.join(
            active_days(read_before(spark, source, TODO, today)), "user_id", "left"
        )
        .groupBy("user_id", "registration_date")
        .agg(
            (first_week_active_days >= ACTIVATION_DAYS).alias("activated"),
            has_churned(F.max("date"), today, ACTIVE_DAYS).alias("churned"),
        )
    )
    cohort_counts = user_status.groupBy(
        trunc("registration_date", "week").alias("cohort_week"), "activated"
    ).agg(count("*").alias("users"), count_if("churned").alias("churned"))
    share = col("users") / F.sum("users").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week", "activated", "users", share.alias("share"), "churned"
    )


def onboarding_funnel(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Count the users in each monthly cohort who create a list, then create a todo, then finish such a todo."""
    users = registrations(read_before(spark, source, USER, today), "creator_id")
    lists = read_before(spark, source, LIST, today).select(
        "id", "creator_id", "created_at"
    )
    first_lists = (
        lookup(lists, users, ["creator_id"], "inner")
        .filter(col("created_at") >= col("registration_dt"))
        .groupBy("creator_id")
        .agg(F.min("created_at").alias("first_list_at"))
    )
    # A user has a todo after their first list if and only if their latest todo is, so two timestamps per user suffice.
    is_done = (
        col("is_finished")
        & (col("finished_at") >= col("created_at"))
        & is_before_day("finished_at", today)
    )
    latest_todos = (
        read_before(spark, source, TODO, today)
        .groupBy("creator_id")
        .agg(
            F.max("created_at").alias("todo_at"),
            F.max(when(is_done, col("created_at"))).alias("done_todo_at"),
        )
    )
    return (
        users.join(first_lists, "creator_id", "left")
        .join(latest_todos, "creator_id", "left")
        .groupBy(truncate_to_month("registration_dt").alias("cohort_month"))
        .agg(
            count("*").alias("registered"),
            count("first_list_at").alias("made_list"),
            count_if(col("todo_at") >= col("first_list_at")).alias("wrote_todo"),
            count_if(col("done_todo_at") >= col("first_list_at")).alias(
                "finished_todo"
            ),
        )
    )


def churn_survival(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of user lifetimes, treating users who are still active as censored."""
    first_date = F.min(truncate_to_day("created_at"))
    last_date = F.max(truncate_to_day("created_at"))
    user_lifetimes = (
        read_before(spark, source, TODO, today)
        .groupBy("creator_id")
        .agg(
            date_diff(last_date, first_date).alias("lifetime_days"),
            has_churned(last_date, today, days).alias("gone"),
        )
    )
    lifetime_counts = user_lifetimes.groupBy("lifetime_days").agg(
        count_if("gone").alias("churned"), count_if(~col("gone")).alias("censored")
    )
    # Both windows are unpartitioned, but their input has only one row per distinct lifetime.
    at_risk = F.sum(col("churned") + col("censored")).over(
        Window.orderBy(desc("lifetime_days"))
    )
    survival = product(1 - col("churned") / col("at_risk")).over(
        Window.orderBy("lifetime_days")
    )
    life_table = lifetime_counts.select(
        "lifetime_days", at_risk.alias("at_risk"), "churned", "censored"
    )
    return life_table.withColumn("survival", survival)
