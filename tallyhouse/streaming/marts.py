"""Incremental updates to the data marts between nightly runs.

Exact distinct list counts require every user's lists as state. Spark would hold a very active user's
lists in a single state value on one task, so they are stored as separate tally rows instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.tallies import TALLIED, daily_rows, tally, updated_tallies
from tallyhouse.plans.changes.summaries import (
    DAILY_MART_TABLE,
    Summary,
    build_copartitioned_tally_table,
)
from tallyhouse.schemas import DATE, LONG, columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.store import USER_PARTITION_EXPR, ChangeSet, Store, Table
from tallyhouse.sources.tables import Source, read_table
from tallyhouse.streaming.runner import MicroBatchConfig, read_stream, run_stream

LIST_TOTALS_SCHEMA = columns(
    user_id=LONG, list_id=LONG, last_date=DATE, todos=LONG, finished=LONG
)
USER_TOTALS_SCHEMA = columns(
    user_id=LONG,
    last_active_date=DATE,
    total_todo=LONG,
    total_list=LONG,
    total_finished_todo=LONG,
)


def stream_daily_user_todo(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Incrementally update the daily activity mart; it always matches a nightly build over the same todos."""
    tables = {
        "tallies": build_copartitioned_tally_table(DAILY_MART_TABLE),
        "daily": DAILY_MART_TABLE,
    }
    store = Store(spark, target or create_scratch_folder(spark, "daily"), tables)

    def process_batch(todos: DataFrame) -> dict[str, ChangeSet]:
        batch_tallies = materialize(tally(todos))
        affected_keys = batch_tallies.select("user_id", "date").distinct()
        tallies = materialize(
            updated_tallies(
                store.read("tallies", near=batch_tallies), batch_tallies, affected_keys
            )
        )
        daily = daily_rows(
            tallies, read_table(spark, source, "app_users"), corrected=False
        )
        return {"tallies": ChangeSet(tallies), "daily": ChangeSet(daily)}

    run_stream(
        read_stream(spark, source, "app_todos", pace).select(*TALLIED.names),
        store,
        process_batch,
        pace,
    )
    return store.read("daily")


def stream_dim_user(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Maintain per-user totals from the todo change feed, applying retractions for updates and deletes.

    Totals are rolled up from one row per user and list, so a change by a very active user re-aggregates
    the days of one list rather than their whole history.
    """
    list_summary = Summary(
        "list_totals",
        Table(LIST_TOTALS_SCHEMA, ("user_id", "list_id"), USER_PARTITION_EXPR),
        _aggregate_list_totals,
    )
    user_summary = Summary(
        "totals",
        Table(USER_TOTALS_SCHEMA, ("user_id",), USER_PARTITION_EXPR),
        _aggregate_user_totals,
        base=list_summary,
    )
    target = target or create_scratch_folder(spark, "totals")
    store = user_summary.open(
        spark, target, lambda: read_table(spark, source, "app_todos")
    )
    run_stream(
        read_stream(spark, source, "todo_changes", pace),
        store,
        lambda changes: user_summary.patches(store, changes),
        pace,
    )
    return store.read(user_summary.name)


def _aggregate_list_totals(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("user_id", "list_id").agg(
        F.max("date").alias("last_date"),
        F.sum("todos").alias("todos"),
        F.sum("finished").alias("finished"),
    )


def _aggregate_user_totals(list_totals: DataFrame) -> DataFrame:
    return (
        list_totals.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("last_date").alias("last_active_date"),
            F.sum("todos").alias("total_todo"),
            count("list_id").alias("total_list"),
            F.sum("finished").alias("total_finished_todo"),
        )
    )
