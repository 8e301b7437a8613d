"""Parquet tables in the session catalog, which expose the marts to SQL users and reporting tools."""

import re
from dataclasses import dataclass
from datetime import date
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    quote,
    substring_index,
)
from pyspark.sql.types import StructType

from tallyhouse.session import setting, shuffle_partitions
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_overwrite_mode_lock = Lock()


def ensure_namespace(
    spark: SparkSession, namespace: str | None, location: str | None = None
) -> str:
    """Create a namespace if it does not exist and return its name.

    It is stored at ``location``, or at the catalog's default location. If ``namespace`` is None,
    a unique name is generated and the location defaults to scratch space.
    """
    if namespace is None:
        namespace = f"tallyhouse_{uuid4().hex}"
        location = location or create_scratch_folder(spark, "warehouse")
    if not re.fullmatch(r"\w+(\.\w+)?", namespace):
        raise ValueError(f"not a namespace: {namespace!r}")
    statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
    if location:
        uri = FileSystem(spark, location).qualified(location)
        statement += " LOCATION '{}'".format(
            uri.replace("\\", "\\\\").replace("'", "\\'")
        )
    spark.sql(statement)
    return namespace


@dataclass(frozen=True)
class CatalogTable:
    """A table in a catalog namespace. Overwrites are not atomic for readers, but a rerun always repairs the table."""

    spark: SparkSession
    namespace: str
    name: str
    schema: StructType
    day: str | None = None
    """The date partition column, or None for an unpartitioned table."""

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    def read(self) -> DataFrame:
        return self.spark.table(str(self)).select(*self.schema.names)

    def has_files(self) -> bool:
        return bool(self.read().inputFiles())

    def ensure(self) -> "CatalogTable":
        """Create the table if it does not exist. Raise if existing data is partitioned differently.

        Files left in the table directory by an earlier application are registered with the new table,
        so the data outlives an in-memory catalog.
        """
        expected_cols = [self.day] if self.day else []
        if self.spark.catalog.tableExists(str(self)):
            self._require_layout(self._partition_columns(), expected_cols)
            return self
        table_dir = f"{unquote(self.spark.catalog.getDatabase(self.namespace).locationUri)}/{self.name}"
        fs = FileSystem(self.spark, table_dir)
        fs.make_folder(table_dir)
        if entries := fs.names(table_dir):
            self._require_layout(
                sorted({name.partition("=")[0] for name in entries if "=" in name}),
                expected_cols,
            )
        partition_clause = f"PARTITIONED BY ({self.day})" if self.day else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self} ({self.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION '{self.name}'"
        )
        if entries and self.day:
            self.spark.catalog.recoverPartitions(str(self))
        return self

    def replace_rows(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``.

        A static overwrite truncates the table before evaluating the query. If the table has data, the
        new rows are therefore computed first, so that a failed computation leaves the table unchanged.
        """
        if self.day and (existing_days := self._stored_days()):
            self._swap_days(rows, existing_days)
        else:
            with scratch_scope():
                self._overwrite(
                    self._dealt(materialize(rows) if self.has_files() else rows),
                    "static",
                )

    def replace_days(self, rows: DataFrame, first_day: date, last_day: date) -> None:
        """Overwrite the partitions in an inclusive date range with the matching ``rows``, leaving others untouched."""
        in_range = col(self.day).between(first_day, last_day)
        self._swap_days(rows.filter(in_range), self._stored_days(in_range))

    def _stored_days(self, condition: Column | str = "true") -> set[str]:
        """Return the partition dates registered in the catalog as SQL literals, without reading data files."""
        day_col = substring_index("partition", "=", -1).try_cast("date").alias(self.day)
        partitions_df = (
            self.spark.sql(f"SHOW PARTITIONS {self}").select(day_col).filter(condition)
        )
        return {
            literal
            for (literal,) in partitions_df.select(self._day_literal()).collect()
        }

    def _swap_days(self, rows: DataFrame, existing_days: set[str]) -> None:
        """Replace partitions with a dynamic overwrite, which stages the rows once and moves the files into place."""
        metrics = Observation()
        self._overwrite(
            self._dealt(rows).observe(
                metrics, collect_set(self._day_literal()).alias("days")
            ),
            "dynamic",
        )
        # A dynamic overwrite only replaces partitions that receive rows, so clear and drop the stale ones.
        nulls = ", ".join("NULL" for _ in self.schema.names[1:])
        for day in existing_days.difference(metrics.get.get("days", ())):
            self.spark.sql(
                f"INSERT OVERWRITE {self} PARTITION ({self.day} = {day}) SELECT {nulls} LIMIT 0"
            )
            self.spark.sql(
                f"ALTER TABLE {self} DROP IF EXISTS PARTITION ({self.day} = {day})"
            )

    def _day_literal(self) -> Column:
        return coalesce(quote(col(self.day).cast("string")), lit("NULL"))

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows so that each task writes a few adjacent days and large days span several tasks."""
        num_partitions = shuffle_partitions(self.spark)
        return (
            rows.repartitionByRange(num_partitions, self.day, self.schema.names[0])
            if self.day
            else rows
        )

    def _overwrite(self, rows: DataFrame, mode: str) -> None:
        # insertInto matches columns by position and only reads the overwrite mode from the session config.
        with _overwrite_mode_lock, setting(self.spark, _OVERWRITE_MODE, mode):
            rows.select(*self.spark.table(str(self)).columns).write.insertInto(
                str(self), overwrite=True
            )

    def _require_layout(self, actual: list[str], expected: list[str]) -> None:
        if actual != expected:
            raise ValueError(
                f"{self} is partitioned by {actual} instead of {expected}; rebuild it in a new location"
            )

    def _partition_columns(self) -> list[str]:
        # DESCRIBE lists partition columns last, under a header. catalog.listColumns would run a Spark job per column.
        lines = [
            row.col_name for row in self.spark.sql(f"DESCRIBE TABLE {self}").collect()
        ]
        return lines[lines.index("# col_name") + 1 :] if "# col_name" in lines else []
