"""Appending to several Parquet tables, flat or partitioned by month, exactly once.

A load is first written beside the tables. A marker then declares it complete, and its files are
moved in, table by table. A run that stops before the marker has changed no table; one that
stops after it is finished by the next run. One load at a time may write to a folder.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import ENTITIES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import table_path, with_month_partition, write_tables


def append_once(
    spark: SparkSession,
    target: str,
    load_id: str,
    build_tables: Callable[[], Mapping[str, DataFrame]],
    validate: Callable[[str], None] = lambda staging_path: None,
) -> None:
    """Append the tables returned by ``build_tables``, in order, unless ``load_id`` is already committed.

    ``build_tables`` is only called for a new load, after all earlier loads have been fully applied.
    Missing tables are created. ``validate`` receives the staging directory and can raise to reject the load.
    """
    fs = FileSystem(spark, target)
    for marker in fs.names(f"{target}/_loads/pending"):
        _mark_load_done(spark, target, marker)
    marker = f"{load_id}.json"
    if fs.exists(f"{target}/_loads/done/{marker}"):
        return
    staging_dir = fs.temporary_folder(f"{target}/_loads/attempts", "load")
    try:
        with scratch_scope():
            tables = dict(build_tables())
            for entity in ENTITIES:
                if entity.table in tables and fs.is_partitioned(
                    table_path(target, entity.table)
                ):
                    tables[entity.table] = with_month_partition(
                        tables[entity.table], entity
                    )
            write_tables(spark, staging_dir.location, tables)
            validate(staging_dir.location)
    except BaseException:
        staging_dir.remove()
        raise
    staging_dir.keep()
    relative_path = f"_loads/attempts/{staging_dir.location.rpartition('/')[2]}"
    fs.create_json(
        f"{target}/_loads/pending/{marker}",
        {"attempt": relative_path, "tables": list(tables)},
    )
    _mark_load_done(spark, target, marker)


def _mark_load_done(spark: SparkSession, target: str, marker: str) -> None:
    fs = FileSystem(spark, target)
    manifest = fs.read_json(f"{target}/_loads/pending/{marker}")
    for name in manifest["tables"]:
        src, dest = table_path(f"{target}/{manifest['attempt']}", name), table_path(
            target, name
        )
        moves = []
        for partition in (
            [f"/{month}" for month in fs.names(src)] if fs.is_partitioned(src) else [""]
        ):
            fs.make_folder(dest + partition)
            moves += (
                (f"{src}{partition}/{file}", f"{dest}{partition}/{file}")
                for file in fs.names(src + partition)
            )
        run_concurrently(spark, lambda move: fs.move(*move), moves)
    fs.make_folder(f"{target}/_loads/done")
    fs.move(f"{target}/_loads/pending/{marker}", f"{target}/_loads/done/{marker}")
