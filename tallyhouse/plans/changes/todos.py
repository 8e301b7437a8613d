"""Incremental updates to the todo table and the corrected daily mart from the todo change feed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_before_day
from tallyhouse.operators.changes import (
    snapshot_to_replica,
    get_live_rows,
    get_newer_versions,
    build_replica_schema,
)
from tallyhouse.operators.tallies import daily_rows, date_by_registration
from tallyhouse.plans.changes.summaries import DAILY_MART_TABLE, Summary
from tallyhouse.schemas import TODO
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope
from tallyhouse.sources.store import ChangeSet, Store, Table, id_range_partition_expr
from tallyhouse.sources.tables import Source, read_table


def merge_todo_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the stored todo table, and return that table."""
    tables = {
        "todos": Table(
            build_replica_schema(TODO.schema), ("id",), id_range_partition_expr("id")
        )
    }
    store = Store(spark, target or create_scratch_folder(spark, "todos"), tables)
    if store.is_new:
        store.load("todos", snapshot_to_replica(read_table(spark, source, "app_todos")))
    feed = read_table(spark, source, "todo_changes")
    store.commit(
        {"todos": ChangeSet(get_newer_versions(store.read("todos", near=feed), feed))}
    )
    return get_live_rows(store.read("todos"))


def refresh_from_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    stops: Sequence[date] = (date(2024, 3, 16),),
) -> DataFrame:
    """Incrementally refresh the corrected daily mart from the change feed, and return the mart.

    A backlog is processed in batches: one for the changes that arrived before each cutoff date in
    ``stops``, and one for the rest. Each batch overwrites only the affected dates, including historical
    ones. The same commit records the latest arrival time seen and each todo's last applied change,
    which lets the next batch identify new changes regardless of when they arrived.
    """
    users = read_table(spark, source, "app_users")
    feed = read_table(spark, source, "todo_changes")
    mart = Summary(
        "daily", DAILY_MART_TABLE, partial(daily_rows, users=users, corrected=True)
    )
    store = mart.open(
        spark,
        target or create_scratch_folder(spark, "daily"),
        lambda: read_table(spark, source, "app_todos"),
    )
    for cutoff in sorted(stops):
        _apply_new_changes(
            mart, store, feed.filter(is_before_day("arrived_at", cutoff)), users
        )
    _apply_new_changes(mart, store, feed, users)
    return store.read(mart.name)


@scratch_scope()
def _apply_new_changes(
    mart: Summary, store: Store, feed: DataFrame, users: DataFrame
) -> None:
    (high_watermark,) = feed.agg(F.max("arrived_at").cast("string")).first()
    if high_watermark is not None:
        high_watermark = max(high_watermark, store.progress.get("applied_up_to", ""))
        # The replica stores the timestamp each todo was counted under, so a retraction applies to the same date.
        store.commit(
            mart.patches(store, date_by_registration(feed, users), ids=feed),
            applied_up_to=high_watermark,
        )
