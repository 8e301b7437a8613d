"""User-level behavior: activity streaks, spikes, returning logins and usage distribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from tallyhouse.defaults import ACTIVE_DAYS, TODAY
from tallyhouse.functions.dates import truncate_to_day, subtract_days
from tallyhouse.operators.activity import (
    active_days,
    count_todos_per_day,
    with_activity_gaps,
)
from tallyhouse.operators.frames import stack
from tallyhouse.schemas import LIST, TODO, USER
from tallyhouse.sources.tables import Source, read_before, read_table


def activity_streaks(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Return each user's longest streak of consecutive active days and their current streak as of yesterday."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = date_sub(
        "date", row_number().over(Window.partitionBy("user_id").orderBy("date"))
    )
    streaks = (
        active_days(read_before(spark, source, TODO, today))
        .withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(
            count("*").alias("length"),
            F.min("date").alias("start"),
            F.max("date").alias("end"),
        )
    )
    current_streak = when(
        col("end") == subtract_days(today, 1), col("length")
    ).otherwise(0)
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("longest_start"),
        F.max(current_streak).alias("current_streak"),
    )


def activity_spikes(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 30,
    min_baseline_days: int = 5,
    factor: int = 3
) -> DataFrame:
    """Find days when a user's todo count exceeds ``factor`` times their mean per active day in the prior ``days`` days."""
    baseline_window = (
        Window.partitionBy("user_id").orderBy(unix_date("date")).rangeBetween(-days, -1)
    )
    baselines = count_todos_per_day(read_table(spark, source, "app_todos")).withColumns(
        {
            "baseline_days": count("*").over(baseline_window),
            "baseline_todos": F.sum("todo_count").over(baseline_window),
        }
    )
    is_spike = col("todo_count") * col("baseline_days") > factor * col("baseline_todos")
    return (
        baselines.filter((col("baseline_days") >= min_baseline_days) & is_spike)
        .withColumn("baseline_mean", col("baseline_todos") / col("baseline_days"))
        .drop("baseline_todos")
    )


def returned_logins(
    spark: SparkSession, source: Source, *, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Find logins that follow at least ``days`` days of inactivity.

    The user table keeps only the latest login, so the others are recovered from its change feed.
    """
    login_cols = (
        col("id").alias("user_id"),
        truncate_to_day("last_login_dt").alias("date"),
    )
    logins = stack(
        read_table(spark, source, table).select(*login_cols)
        for table in ("app_users", "user_changes")
    )
    return (
        with_activity_gaps(logins.distinct())
        .filter(col("gap_days") > days)
        .withColumnRenamed("date", "return_date")
    )


def usage_distribution(
    spark: SparkSession, source: Source, *, today: date = TODAY, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute histograms of registered users by their number of lists, todos and recent active days."""
    list_counts = (
        read_before(spark, source, LIST, today)
        .groupBy(col("creator_id").alias("user_id"))
        .agg(count("*").alias("lists"))
    )
    is_recent = col("date") >= subtract_days(today, days)
    todo_stats = (
        count_todos_per_day(read_before(spark, source, TODO, today))
        .groupBy("user_id")
        .agg(
            F.sum("todo_count").alias("todos"), count_if(is_recent).alias("active_days")
        )
    )
    histogram = (
        read_before(spark, source, USER, today)
        .select(col("id").alias("user_id"))
        .join(list_counts, "user_id", "left")
        .join(todo_stats, "user_id", "left")
        .fillna(0)
        .unpivot([], ["lists", "todos", "active_days"], "measure", "amount")
        .groupBy("measure", "amount")
        .agg(count("*").alias("users"))
    )
    # Amounts that sum to n have at most sqrt(2n) distinct values, so these window partitions stay small.
    measure_window = Window.partitionBy("measure")
    cumulative_share = F.sum("users").over(measure_window.orderBy("amount")) / F.sum(
        "users"
    ).over(measure_window)
    return histogram.withColumn("cumulative_share", cumulative_share)
