"""The size of the audience on every day and in every month, from ``first_day`` to yesterday.

Activity before ``first_day`` counts as history.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.defaults import ACTIVE_DAYS, LAUNCH_DATE, TODAY
from tallyhouse.functions.dates import subtract_days, truncate_to_month
from tallyhouse.operators.activity import active_days, compute_active_user_deltas
from tallyhouse.operators.calendars import compute_daily_totals, running_total_by_date
from tallyhouse.schemas import TODO
from tallyhouse.sources.tables import Source, read_before


def engagement_history(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = LAUNCH_DATE,
    today: date = TODAY
) -> DataFrame:
    """Exact daily, weekly and monthly active users, churned users and stickiness for every day."""
    days = active_days(read_before(spark, source, TODO, today))
    changes = compute_active_user_deltas(days, {"dau": 1, "wau": 7, "mau": ACTIVE_DAYS})
    levels = compute_daily_totals(changes, first_day, subtract_days(today, 1)).select(
        "date",
        *(running_total_by_date(count).alias(count) for count in ("dau", "wau", "mau")),
        running_total_by_date(col("newcomers") - col("mau")).alias("churned"),
    )
    return levels.filter(col("date") >= first_day).withColumn(
        "stickiness", try_divide("dau", "mau")
    )


def growth_accounting(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = LAUNCH_DATE,
    today: date = TODAY
) -> DataFrame:
    """Each month's change in active users, explained by new, retained, resurrected and lost users."""
    months = (
        read_before(spark, source, TODO, today)
        .select("creator_id", truncate_to_month("created_at").alias("date"))
        .distinct()
    )
    previous = lag("date").over(Window.partitionBy("creator_id").orderBy("date"))
    visits = months.select(
        "date",
        lit(1).alias("active"),
        previous.isNull().cast("int").alias("new_users"),
        (add_months(previous, 1) == col("date")).cast("int").alias("retained"),
    )
    first_month = first_day.replace(day=1)
    totals = compute_daily_totals(visits, first_month, subtract_days(today, 1)).filter(
        dayofmonth("date") == 1
    )
    month_before = lag(struct("date", "active")).over(Window.orderBy("date"))
    active_before = when(
        add_months(month_before["date"], 1) == col("date"), month_before["active"]
    )
    return totals.select(
        col("date").alias("month"),
        "active",
        "new_users",
        "retained",
        (col("active") - col("new_users") - col("retained")).alias("resurrected"),
        (active_before.otherwise(0) - col("retained")).alias("lost"),
    ).filter(col("month") >= first_month)
