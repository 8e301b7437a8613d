"""Read and write tables by name, applying their declared schemas on read."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import is_before_day, subtract_days, truncate_to_month
from tallyhouse.schemas import TABLES, Entity
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import FileSystem

Source = str | Mapping[str, DataFrame]
"""A job's input: a directory of ``NAME.parquet`` tables, ``catalog:NAMESPACE``, or DataFrames keyed by table name."""

CATALOG = "catalog:"

# Optional partition column for app tables: the first day of the month in which the record was created.
MONTH_PARTITION = "created_month"


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def catalog_name(source: str, name: str) -> str | None:
    """Return the qualified table name if the source is a catalog namespace, otherwise None."""
    return (
        f"{source.removeprefix(CATALOG)}.{name}"
        if str(source).startswith(CATALOG)
        else None
    )


def with_month_partition(df: DataFrame, entity: Entity) -> DataFrame:
    return df.withColumn(MONTH_PARTITION, truncate_to_month(entity.created))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins against it are optimized away."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def read_table(
    spark: SparkSession, source: Source, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from a source. ``schema`` is required for tables not declared in ``schemas.TABLES``."""
    schema = schema or TABLES[name]
    return conform_to_schema(
        _read_with_partition_columns(spark, source, name, schema), schema
    )


def read_if_present(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a directory, or return an empty DataFrame if it does not exist yet."""
    if FileSystem(spark, folder).exists(table_path(folder, name)):
        return read_table(spark, folder, name)
    return create_empty_df(spark, TABLES[name])


def read_before(
    spark: SparkSession,
    source: Source,
    entity: Entity,
    day: date,
    days: int | None = None,
) -> DataFrame:
    """Read the users, lists or todos created before ``day``, optionally limited to a lookback of ``days`` days.

    Spark doesn't push TIMESTAMP_NTZ filters down to Parquet row groups, so only partition pruning reduces the scan.
    """
    df = _read_with_partition_columns(
        spark, source, entity.table, entity.schema
    ).filter(is_before_day(entity.created, day))
    if days is not None:
        first_day = subtract_days(day, days)
        df = df.filter(~is_before_day(entity.created, first_day))
        if MONTH_PARTITION in df.columns:
            df = df.filter(
                col(MONTH_PARTITION).between(
                    first_day.replace(day=1), subtract_days(day, 1)
                )
            )
    return conform_to_schema(df, entity.schema)


def write_tables(
    spark: SparkSession,
    target: str,
    tables: Mapping[str, DataFrame],
    *,
    replace: bool = False,
) -> None:
    """Write tables to a directory that can then be used as a source. Overwriting existing ones requires ``replace``.

    Tables that have the ``MONTH_PARTITION`` column are partitioned by it.
    """
    fs = FileSystem(spark, target)
    if not replace and (
        existing := [name for name in tables if fs.exists(table_path(target, name))]
    ):
        raise FileExistsError(f"{target} already holds {', '.join(existing)}")

    def write_table(name: str) -> None:
        partition_col = (
            MONTH_PARTITION if MONTH_PARTITION in tables[name].columns else None
        )
        tables[name].write.parquet(
            table_path(target, name),
            "overwrite" if replace else "error",
            partitionBy=partition_col,
        )

    run_concurrently(spark, write_table, tables)


def _read_with_partition_columns(
    spark: SparkSession, source: Source, name: str, schema: StructType
) -> DataFrame:
    if source is None:
        raise ValueError(f"this needs a source with the table {name}")
    if isinstance(source, Mapping):
        return source[name]
    if qualified_name := catalog_name(source, name):
        return spark.table(qualified_name)
    return spark.read.schema(schema).parquet(table_path(source, name))
