"""SparkSession creation, configuration and concurrency helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming queries keep per-user state, which would not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default, partition discovery on a date-partitioned table launches one task per day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

ROWS_PER_TASK = 2_000_000

# Narrow rows expand to 10-40x their compressed size when sorted or loaded into a hash table.
ROWS_PER_SMALL_TASK = 500_000
SMALL_SPLIT_SIZE = "16m"
SMALL_SHUFFLE_PARTITION = 8 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for a row count, for stages whose cost Spark cannot infer from the shuffle size."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def small_tasks(spark: SparkSession, rows: int, fan_out: int = 1) -> Iterator[None]:
    """Temporarily scale the partition count with the row count so that task size stays bounded.

    ``fan_out`` is the number of output rows per input row. AQE coalesces partitions by input size only.
    """
    num_partitions = max(
        shuffle_partitions(spark), rows * fan_out // ROWS_PER_SMALL_TASK
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        setting(spark, "spark.sql.files.maxPartitionBytes", SMALL_SPLIT_SIZE),
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(SMALL_SHUFFLE_PARTITION // fan_out),
        ),
    ):
        yield


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run ``action`` on each item in a thread pool, so that one blocking call doesn't leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
