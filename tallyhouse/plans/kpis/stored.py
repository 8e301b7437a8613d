"""The KPI history table: one report per day, derived from the daily mart."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, expr, inline, struct

from tallyhouse.defaults import (
    ACTIVATION_DAYS,
    ACTIVE_DAYS,
    FIRST_WEEK_DAYS,
    LAUNCH_DATE,
    TODAY,
)
from tallyhouse.functions.dates import truncate_to_day, subtract_days
from tallyhouse.operators.activity import (
    compute_active_user_deltas,
    is_in_first_week,
    with_activity_gaps,
)
from tallyhouse.operators.calendars import compute_daily_totals, running_total_by_date
from tallyhouse.operators.frames import stack
from tallyhouse.plans.kpis.adoption import COHORT_DAYS, NEW_USER_DAYS
from tallyhouse.plans.kpis.report import build_report_columns
from tallyhouse.plans.marts.refresh import get_daily_table, rebuild_daily_mart
from tallyhouse.schemas import LIST, USER
from tallyhouse.sources.catalog import CatalogTable, ensure_namespace
from tallyhouse.sources.tables import Source, read_before

HISTORY_TABLE = "kpi_history"


def refresh_kpi_history(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    *,
    first_day: date = LAUNCH_DATE,
    last_day: date = TODAY,
    refresh_mart: bool = True,
    location: str | None = None,
) -> DataFrame:
    """Store the KPI report for each day from ``first_day`` to ``last_day``, and return the full table.

    This is the nightly KPI job. All todo metrics come from the corrected daily mart, which is rebuilt
    first unless ``refresh_mart`` is false. Only dates in the range are overwritten, so a range can be
    rerun or backfilled in chunks.
    """
    if first_day > last_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    namespace = ensure_namespace(spark, namespace, location)
    if refresh_mart:
        rebuild_daily_mart(spark, source, namespace, corrected=True)
    mart_df = (
        get_daily_table(spark, namespace, corrected=True)
        .read()
        .filter(col("date") < last_day)
    )
    deltas = _compute_daily_deltas(
        mart_df,
        *(read_before(spark, source, entity, last_day) for entity in (USER, LIST)),
    )
    # Each report is a snapshot as of the end of the previous day.
    daily_totals = compute_daily_totals(
        deltas, subtract_days(first_day, 1), subtract_days(last_day, 1)
    )
    running_totals = daily_totals.withColumns(
        {metric: running_total_by_date(metric) for metric in daily_totals.columns[1:]}
    )
    reports = running_totals.select(
        date_add("date", 1).alias("report_date"), *build_report_columns()
    )
    history_table = CatalogTable(
        spark, namespace, HISTORY_TABLE, reports.schema.toNullable(), "report_date"
    ).ensure()
    history_table.replace_days(reports, first_day, last_day)
    return history_table.read()


def _compute_daily_deltas(
    mart_df: DataFrame, users: DataFrame, lists: DataFrame
) -> DataFrame:
    """Compute the change in each of the report's counts on each ``date``."""
    user_days = mart_df.select("user_id", "date")
    registration_date = truncate_to_day("registration_dt")
    # Take registration times from the user table, since the mart's copy may be stale.
    activated_users = (
        user_days.join(
            users.select(col("id").alias("user_id"), "registration_dt"), "user_id"
        )
        .filter(is_in_first_week(col("date"), registration_date))
        .groupBy("user_id", "registration_dt")
        .count()
        .filter(col("count") >= ACTIVATION_DAYS)
    )
    reactivations = with_activity_gaps(user_days).filter(col("gap_days") > ACTIVE_DAYS)
    cohort_span = (FIRST_WEEK_DAYS - 1, COHORT_DAYS)
    return stack(
        [
            compute_active_user_deltas(
                user_days, {"dau": 1, "mau": ACTIVE_DAYS}
            ).withColumn("churned", expr("newcomers - mau")),
            mart_df.selectExpr(
                "date", "todo_count AS todos", "finished_count AS finished"
            ),
            _compute_span_deltas(reactivations, col("date"), returned=(0, ACTIVE_DAYS)),
            _compute_span_deltas(
                users,
                registration_date,
                users=(0,),
                new_users=(0, NEW_USER_DAYS),
                cohort_users=cohort_span,
            ),
            _compute_span_deltas(
                activated_users, registration_date, activated_users=cohort_span
            ),
            _compute_span_deltas(lists, truncate_to_day("created_at"), lists=(0,)),
        ]
    )


def _compute_span_deltas(
    df: DataFrame, event_date: Column, **spans: tuple[int, ...]
) -> DataFrame:
    """Compute daily deltas for metrics that count each row during a span of days.

    Each span is ``(start,)`` or ``(start, end)``, in days after ``event_date``. A row adds 1 to the
    metric at the start offset and subtracts 1 at the end offset, if there is one.
    """

    def build_delta(metric: str, offset_days: int, sign: int) -> Column:
        delta_columns = (
            (col("count") * sign * int(name == metric)).alias(name) for name in spans
        )
        return struct(date_add("day", offset_days).alias("date"), *delta_columns)

    deltas = (
        build_delta(metric, offset_days, sign)
        for metric, span in spans.items()
        for offset_days, sign in zip(span, (1, -1))
    )
    return df.groupBy(event_date.alias("day")).count().select(inline(array(*deltas)))
