"""Streaming validation of staged todos against the table constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.constraints import OUTCOME_LOADED, with_load_outcome
from tallyhouse.operators.frames import stack
from tallyhouse.schemas import TABLES, TODO
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.store import ChangeSet, Store, Table, id_range_partition_expr
from tallyhouse.sources.tables import Source, read_table
from tallyhouse.streaming.runner import MicroBatchConfig, read_stream, run_stream

LOAD_TABLES = {
    "todos": Table(TABLES[TODO.staged_table], part=id_range_partition_expr("row_no")),
    "quarantine": Table(
        TABLES[TODO.quarantine_table], part=id_range_partition_expr("row_no")
    ),
}


def stream_load_todos(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Append valid staged todos to ``todos`` and invalid ones to ``quarantine``, and return each row's outcome.

    Files are expected in ``row_no`` order. An id is a duplicate if it exists in the app table or in any earlier
    staged row, regardless of age. Foreign keys are checked against the app tables, which are re-read every batch.
    """
    store = Store(spark, target or create_scratch_folder(spark, "load"), LOAD_TABLES)

    def read_outcomes() -> DataFrame:
        loaded = store.read("todos").withColumn("outcome", lit(OUTCOME_LOADED))
        return loaded.unionByName(store.read("quarantine")).select(
            "row_no", "id", "outcome"
        )

    def process_batch(staged: DataFrame) -> dict[str, ChangeSet]:
        existing_ids = stack(
            df.select("id")
            for df in (read_table(spark, source, TODO.table), read_outcomes())
        )
        parents = {
            parent: read_table(spark, source, parent.table)
            for parent in TODO.parents.values()
        }
        validated = materialize(with_load_outcome(staged, TODO, existing_ids, parents))
        is_loaded = col("outcome") == OUTCOME_LOADED
        return {
            "todos": ChangeSet(validated.filter(is_loaded)),
            "quarantine": ChangeSet(validated.filter(~is_loaded)),
        }

    run_stream(
        read_stream(spark, source, TODO.staged_table, pace), store, process_batch, pace
    )
    return read_outcomes()
