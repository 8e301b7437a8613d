"""Read file streams and commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLES
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import ChangeSet, Store
from tallyhouse.sources.tables import (
    Source,
    catalog_name,
    conform_to_schema,
    table_path,
)


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings for a stream."""

    files_per_batch: int | None = None
    """Maximum number of files per micro-batch, oldest first. Defaults to all available files."""
    interval: str | None = None
    """Processing-time trigger interval, such as '5 minutes'. If set, the query polls for new files until stopped."""


def read_stream(
    spark: SparkSession, source: Source, table_name: str, pace: MicroBatchConfig
) -> DataFrame:
    """Read a table as a stream of its files, or use the streaming DataFrame that ``source`` maps it to."""
    if isinstance(source, Mapping):
        return conform_to_schema(source[table_name], TABLES[table_name])
    # By default Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    if catalog_table := catalog_name(source, table_name):
        return conform_to_schema(reader.table(catalog_table), TABLES[table_name])
    path = table_path(source, table_name)
    if FileSystem(spark, path).is_file(path):
        # A streaming source path must be a directory or a glob pattern.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return conform_to_schema(
        reader.schema(TABLES[table_name]).parquet(path), TABLES[table_name]
    )


def run_stream(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], Mapping[str, ChangeSet]],
    pace: MicroBatchConfig,
) -> None:
    """Commit the change sets that ``process_batch`` returns for each micro-batch, together with the batch id.

    Spark may replay the last batch after a restart; the stored batch id makes the commit idempotent.
    """

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress.get("batch", -1)
        if batch_id > last_committed_id:
            store.commit(process_batch(batch_df), batch=batch_id)
        elif batch_id == last_committed_id:
            # The replayed batch must still be executed for Spark to update its aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint in {store.folder} is older than the tables beside it"
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.folder}/_checkpoint"
    )
    query = writer.trigger(**trigger).foreachBatch(commit_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
