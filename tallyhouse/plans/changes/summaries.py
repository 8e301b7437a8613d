"""Incremental maintenance of rollups of the todo tallies from the todo change feed, in batch or streaming mode."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.changes import (
    snapshot_to_replica,
    get_newer_versions,
    build_replica_schema,
    compute_signed_deltas,
)
from tallyhouse.operators.skew import semi_join
from tallyhouse.operators.tallies import (
    TALLIED,
    TALLIES,
    tally,
    updated_tallies,
    without_cancelled,
)
from tallyhouse.schemas import DAILY_MART_SCHEMA, LONG, columns
from tallyhouse.session import small_tasks
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import ChangeSet, Store, Table, id_range_partition_expr

REPLICA_TABLE = Table(
    build_replica_schema(columns(columns(id=LONG), TALLIED)),
    ("id",),
    id_range_partition_expr("id"),
)
DAILY_MART_TABLE = Table(DAILY_MART_SCHEMA, ("user_id", "date"), part="date")


@dataclass(frozen=True)
class Summary:
    """An aggregate table that ``roll_up`` builds from tallies or from a finer-grained ``base`` summary.

    Its key is a subset of the upstream table's key. The store also holds a narrow replica of the todos, used to
    retract a changed row's previous values, and the upstream tables, so that only affected rows are re-aggregated.
    """

    name: str
    table: Table
    roll_up: Callable[[DataFrame], DataFrame]
    base: "Summary | None" = None

    def open(
        self, spark: SparkSession, path: str, load_snapshot: Callable[[], DataFrame]
    ) -> Store:
        """Open the summary's store, initializing a new one from the todos returned by ``load_snapshot``."""
        store = Store(spark, path, self._tables())
        if store.is_new:
            todos = load_snapshot()
            layout = REPLICA_TABLE.layout(todos)
            with scratch_scope(), small_tasks(spark, layout.rows):
                store.commit(self._first_patches(todos, layout.is_dealt))
        return store

    def patches(
        self, store: Store, feed: DataFrame, ids: DataFrame | None = None
    ) -> dict[str, ChangeSet]:
        """Return the per-table change sets that apply ``feed`` to the store. Summary rows left with no todos are deleted.

        Pass the feed's ids as ``ids`` when they are cheaper to read than the feed itself.
        """
        if self.base:
            change_sets = self.base.patches(store, feed, ids)
            upstream = self._materialize_finer(change_sets, deal=False)
            affected_keys = materialize(
                upstream.draft.keys.select(*self.table.key).distinct()
            )
            unchanged = semi_join(
                store.survivors(self.base.name, upstream.draft, near=affected_keys),
                affected_keys,
            )
            rollup_input = unchanged.unionByName(upstream.rows)
        else:
            replica = store.read("todos", near=feed if ids is None else ids)
            new_versions = materialize(get_newer_versions(replica, feed))
            todos_draft = store.draft("todos", new_versions)
            signed_deltas = compute_signed_deltas(
                todos_draft.doubtful, new_versions, is_sifted=True
            )
            tally_deltas = materialize(
                without_cancelled(tally(signed_deltas, col("sign")))
            )
            affected_keys = materialize(tally_deltas.select(*self.table.key).distinct())
            tallies_draft = store.draft("tallies", affected_keys)
            rollup_input = materialize(
                updated_tallies(
                    tallies_draft.doubtful, tally_deltas, affected_keys, is_sifted=True
                )
            )
            change_sets = {
                "todos": ChangeSet(new_versions, draft=todos_draft),
                "tallies": ChangeSet(rollup_input, draft=tallies_draft),
            }
        return change_sets | {
            self.name: ChangeSet(
                self.roll_up(rollup_input), draft=store.draft(self.name, affected_keys)
            )
        }

    def _tables(self) -> dict[str, Table]:
        upstream = (
            self.base._tables()
            if self.base
            else {
                "todos": REPLICA_TABLE,
                "tallies": build_copartitioned_tally_table(self.table),
            }
        )
        return upstream | {self.name: self.table}

    def _first_patches(
        self, todos: DataFrame, is_partitioned: bool
    ) -> dict[str, ChangeSet]:
        if self.base:
            change_sets = self.base._first_patches(todos, is_partitioned)
        else:
            change_sets = {
                "todos": ChangeSet(snapshot_to_replica(todos), is_dealt=is_partitioned),
                "tallies": ChangeSet(tally(todos)),
            }
        upstream = self._materialize_finer(change_sets, deal=True)
        return change_sets | {self.name: ChangeSet(self.roll_up(upstream.rows))}

    def _materialize_finer(
        self, change_sets: dict[str, ChangeSet], *, deal: bool
    ) -> ChangeSet:
        """Materialize and return the direct upstream table's change set, since it is both written and rolled up.

        For a new table, ``deal`` first repartitions the rows by storage partition, so that the rollup's
        partial aggregation combines nearly all of them before the shuffle.
        """
        name = self.base.name if self.base else "tallies"
        table = self._tables()[name]
        df = change_sets[name].rows
        draft = change_sets[name].draft
        if deal:
            df = table.deal(df, table.writers(df.sparkSession))
        if draft:
            draft = replace(draft, kept=materialize(draft.kept))
        change_sets[name] = ChangeSet(materialize(df), is_dealt=deal, draft=draft)
        return change_sets[name]


def build_copartitioned_tally_table(summary_table: Table) -> Table:
    """Define a tally table with the summary's key and partitioning, so a change affects the same partitions in both."""
    return replace(summary_table, schema=TALLIES)
