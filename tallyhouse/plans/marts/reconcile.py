"""Reconciliation of a stored daily mart against the current todos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, greatest, when

from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.tallies import date_by_registration, tally
from tallyhouse.plans.marts.refresh import agg_daily_user_todo
from tallyhouse.session import small_tasks
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_table

DIFF_COLUMNS = ("todo_diff", "list_diff", "finished_diff")


def reconcile_daily_mart(
    spark: SparkSession, source: Source, *, mart: str | None = None
) -> DataFrame:
    """Return each user and day where the corrected ``mart`` differs from the todos with their change feed applied.

    ``problem`` is 'missing', 'surplus' or 'stale', and differences are current minus stored.
    ``mart`` names a catalog table, which is not modified. If it is omitted, a mart is built from the
    todo table in scratch space, so the result shows the effect of the change feed.
    """
    stored = (
        spark.table(mart)
        if mart
        else agg_daily_user_todo(spark, source, corrected=True)
    )
    todos = read_table(spark, source, "app_todos")
    change_feed = read_table(spark, source, "todo_changes")
    current = tally(
        apply_changes(
            todos,
            date_by_registration(change_feed, read_table(spark, source, "app_users")),
        )
    )
    with small_tasks(spark, todos.count() + change_feed.count() + stored.count()):
        return materialize(_compute_differences(current, stored))


def _compute_differences(current: DataFrame, stored: DataFrame) -> DataFrame:
    # Summing both sides in one aggregation avoids an outer join and is null-safe on the keys.
    signed_counts = current.selectExpr(
        "user_id", "date", "true", "todos", "int(list_id IS NOT NULL)", "finished"
    ).union(
        stored.selectExpr(
            "user_id", "date", "false", "-todo_count", "-list_count", "-finished_count"
        )
    )
    mismatch_type = (
        when(bool_and("is_current"), "missing")
        .when(bool_or("is_current"), "stale")
        .otherwise("surplus")
    )
    return (
        signed_counts.toDF("user_id", "date", "is_current", *DIFF_COLUMNS)
        .groupBy("user_id", "date")
        .agg(
            mismatch_type.alias("problem"),
            *(F.sum(name).alias(name) for name in DIFF_COLUMNS)
        )
        .filter(greatest(*map(F.abs, DIFF_COLUMNS)) > 0)
    )
