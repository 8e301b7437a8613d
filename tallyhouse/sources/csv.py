"""Lossless CSV export and import, and a reader for raw CSV lines."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, initcap, monotonically_increasing_id, row_number
from pyspark.sql.types import StructType

from tallyhouse.sources.files import FileSystem

# Spark's defaults would trim values, escape with backslashes and drop a NUL character next to a quote.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Used only on write, where the default format truncates to milliseconds. Reads are faster without a pattern.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files with headers, overwriting any previous export at ``path``.

    Booleans are written as True and False. Raises FileExistsError if the directory contains non-export files.
    """
    unexpected_files = [
        name
        for name in FileSystem(df.sparkSession, path).names(path)
        if not _is_export_file(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds files that are not a CSV export, such as {unexpected_files[0]}"
        )
    bool_cols = {
        name: initcap(col(name).cast("string"))
        for name, dtype in df.dtypes
        if dtype == "boolean"
    }
    options = {
        **CSV_OPTIONS,
        "timestampNTZFormat": TIME_FORMAT,
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.withColumns(bool_cols).write.options(**options).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_csv``, failing on any record that doesn't match the schema."""
    # The reader substitutes nullValue for unquoted empty fields. With the default (the empty string),
    # quoted empty fields would also be read as null, so use a random sentinel.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_id``, ``file_name`` and ``line``; ids increase in file and line order."""
    split_key = ["file_path", "file_block_start"]
    # The lower 33 bits of this id are the row index within a task, which reads each of its splits in order.
    position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    lines = spark.read.text(path).select(
        "_metadata.*", col("value").alias("line"), position.alias("position")
    )
    splits = (
        lines.select(*split_key)
        .distinct()
        .withColumn("rank", row_number().over(Window.orderBy(*split_key)) - 1)
    )
    line_id = col("rank") * 2**33 + col("position")
    return lines.join(splits, split_key).select(
        line_id.alias("line_id"), "file_name", "line"
    )


def _is_export_file(name: str) -> bool:
    return name.startswith("part-") and name.endswith(".csv")
