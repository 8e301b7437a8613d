"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so losing an executor costs
a few tasks and never a job.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local, setting
from tallyhouse.sources.files import FileSystem, TemporaryFolder

_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local mode falls back to the system temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted on application exit. Jobs use it as their default target."""
    return _create_temp_folder(spark, label).location


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating lineage and giving Spark accurate size stats."""
    return _read_materialized(df, _create_scoped_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate tables and shuffle files."""
    folder = _create_scoped_folder(spark)
    with scratch_scope(), setting(spark, _SHUFFLE_FILE_CLEANUP, "true"):
        return _read_materialized(build_df(), folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block when the block exits, rather than on application exit."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _read_materialized(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    df.write.mode("append").parquet(folder.location)
    return df.sparkSession.read.schema(df.schema).parquet(folder.location)


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = _create_temp_folder(spark, "rows")
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    root = get_shared_root(spark)
    return FileSystem(spark, root).temporary_folder(root, label)
