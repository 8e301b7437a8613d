"""The daily KPI report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from tallyhouse.defaults import ACTIVE_DAYS, TODAY
from tallyhouse.functions.dates import subtract_days, is_in_last_days
from tallyhouse.operators.activity import has_churned
from tallyhouse.operators.frames import combine_aggregates
from tallyhouse.plans.kpis.activity import read_activity
from tallyhouse.plans.kpis.adoption import COHORT_DAYS, NEW_USER_DAYS, new_user_4oo7
from tallyhouse.plans.kpis.audience import compute_user_metrics
from tallyhouse.plans.kpis.usage import count_created_before
from tallyhouse.schemas import LIST, USER
from tallyhouse.sources.tables import Source, read_before


def kpi_report(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    active_days: int = ACTIVE_DAYS,
    new_user_days: int = NEW_USER_DAYS,
    cohort_days: int = COHORT_DAYS,
    mart: str | None = None,
) -> DataFrame:
    """Compute all ten main product KPIs for one day as a single row.

    The todo history, or the stored ``mart`` if given, is aggregated once for all KPIs; activation
    rescans the most recent weeks. Of the marts, only the corrected one provides ``finished_pct``.
    """
    is_churned = has_churned(col("last_active_date"), today, active_days)
    audience_counts = compute_user_metrics(
        read_activity(spark, source, mart, today), today, active_days
    ).agg(
        count_if(col("last_active_date") == subtract_days(today, 1)).alias("dau"),
        count_if(~is_churned).alias("mau"),
        count_if(is_churned).alias("churned"),
        count_if("returned").alias("returned"),
        coalesce(F.sum("todos"), lit(0)).alias("todos"),
        F.sum("finished").alias("finished"),
    )
    user_counts = read_before(spark, source, USER, today).agg(
        count("*").alias("users"),
        count_if(is_in_last_days("registration_dt", today, new_user_days)).alias(
            "new_users"
        ),
    )
    activation_counts = new_user_4oo7(
        spark, source, today=today, cohort_days=cohort_days, mart=mart
    ).agg(
        count("*").alias("cohort_users"), count_if("activated").alias("activated_users")
    )
    return combine_aggregates(
        audience_counts,
        user_counts,
        activation_counts,
        count_created_before(spark, source, LIST, today),
    ).select(build_report_columns())


def build_report_columns() -> list[Column | str]:
    """Return the column expressions that derive the KPIs from the underlying counts."""
    return [
        "dau",
        "mau",
        "new_users",
        "churned",
        "returned",
        try_divide("lists", "users").alias("avg_lists"),
        try_divide("todos", "users").alias("avg_todos"),
        try_divide("dau", "mau").alias("stickiness"),
        try_divide(100 * col("finished"), "todos").alias("finished_pct"),
        "cohort_users",
        "activated_users",
    ]
