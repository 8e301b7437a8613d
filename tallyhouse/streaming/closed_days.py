"""Final daily counts by task name, published as each day closes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import truncate_to_day, make_seconds_interval
from tallyhouse.operators.frames import stack
from tallyhouse.schemas import DATE, LONG, TABLES, TEXT, columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.store import ChangeSet, Store, Table, id_range_partition_expr
from tallyhouse.sources.tables import Source
from tallyhouse.streaming.runner import MicroBatchConfig, read_stream, run_stream

CLOSED_DAY_TABLES = {
    "clock": Table(columns(first_open_day=DATE)),
    "on_time": Table(
        columns(change_id=LONG, date=DATE, description=TEXT),
        part=id_range_partition_expr("change_id"),
    ),
    "late": Table(TABLES["todo_changes"], part=id_range_partition_expr("change_id")),
    "task_days": Table(
        columns(date=DATE, description=TEXT, tasks=LONG), part="trunc(date, 'month')"
    ),
}


def stream_closed_task_days(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    grace_hours: int = 24,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Count inserted todos in the change feed by day and description, appending each day once it closes.

    The feed's ``arrived_at`` drives the watermark: a day closes ``grace_hours`` after it ends. A todo that
    arrives after that, or is delivered after its day was published, is written to the ``late`` table.
    """
    store = Store(
        spark, target or create_scratch_folder(spark, "task-days"), CLOSED_DAY_TABLES
    )
    first_open_day = (
        col("arrived_at") - make_seconds_interval(grace_hours * 3600)
    ).cast("date")
    is_new_todo = (
        (col("op") == "insert")
        & col("created_at").isNotNull()
        & col("description").isNotNull()
    )

    def process_batch(changes: DataFrame) -> dict[str, ChangeSet]:
        min_change_id, batch_watermark = changes.agg(
            F.min("change_id"), F.max(first_open_day)
        ).first()
        if batch_watermark is None:
            return {}
        previous_watermark = (
            store.read("clock").agg(F.max("first_open_day")).first()[0] or date.min
        )
        processed_ids = stack(
            store.read(name).select("change_id") for name in ("on_time", "late")
        )
        new_todos = materialize(
            changes.filter(is_new_todo)
            .distinct()
            .join(
                processed_ids.filter(col("change_id") >= min_change_id),
                "change_id",
                "left_anti",
            )
            .withColumn("date", truncate_to_day("created_at"))
        )
        was_open = col("date") >= lit(previous_watermark.isoformat()).cast("date")
        is_on_time = was_open & (col("date") >= first_open_day)
        finalized_todos = stack(
            [store.read("on_time"), new_todos.filter(is_on_time)]
        ).filter(was_open & (col("date") < batch_watermark))
        return {
            "clock": ChangeSet(
                spark.range(1).select(lit(batch_watermark).alias("first_open_day"))
            ),
            "on_time": ChangeSet(new_todos.filter(is_on_time)),
            "late": ChangeSet(new_todos.filter(~is_on_time)),
            "task_days": ChangeSet(
                finalized_todos.groupBy("date", "description").agg(
                    count("*").alias("tasks")
                )
            ),
        }

    run_stream(
        read_stream(spark, source, "todo_changes", pace), store, process_batch, pace
    )
    return store.read("task_days")
