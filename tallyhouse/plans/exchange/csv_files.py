"""CSV ingestion for users and lists, and CSV export for todos.

The ingest jobs read the source's table of raw lines or, if a path is given, the CSV ``files`` directly.
They skip headers and empty lines, and overwrite two tables in ``target``: the valid rows, and a
quarantine table that identifies each rejected line and the reason. The quarantine table omits the
raw lines, since they may contain passwords.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, sha2, size, when

from tallyhouse.functions.csv_fields import split_raw_fields, unquote_field
from tallyhouse.functions.dates import from_epoch_seconds
from tallyhouse.operators.constraints import OUTCOME_LOADED, with_load_outcome
from tallyhouse.schemas import LIST, TODO, USER
from tallyhouse.sources.csv import read_csv, read_lines, write_csv
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.tables import Source, read_table, write_tables

# The fields of each file type, in order, each mapped to an optional validation regex.
_ID, _EPOCH_SECONDS = "[0-9]{1,18}", "[0-9]{1,10}"
USER_FIELDS = {
    "id": _ID,
    "name": None,
    "email": None,
    "password": None,
    "registration_dt": _EPOCH_SECONDS,
    "last_login_dt": _EPOCH_SECONDS,
    "is_admin": "True|False",
}
LIST_FIELDS = {
    "id": _ID,
    "title": None,
    "created_at": _EPOCH_SECONDS,
    "creator_id": _ID,
}

QUARANTINE_COLUMNS = ("line_id", "file_name", "reason")


def csv_user_ingest(
    spark: SparkSession,
    source: Source | None = None,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Ingest user CSV files into the user schema, hashing passwords, and return the stored rows."""
    target = target or create_scratch_folder(spark, "ingest")
    column_exprs = {
        "id": col("id").cast("bigint"),
        "user_name": col("name"),
        "email": col("email"),
        "password_hash": sha2("password", 256),
        "registration_dt": _parse_epoch_timestamp("registration_dt"),
        "last_login_dt": _parse_epoch_timestamp("last_login_dt"),
        "is_admin": col("is_admin") == "True",
    }
    lines = (
        read_lines(spark, files)
        if files
        else read_table(spark, source, "user_csv_lines")
    )
    with scratch_scope():
        users, invalid_lines = parse_lines(lines, USER_FIELDS, column_exprs)
        users = users.drop("file_name")
        write_tables(
            spark,
            target,
            {"ingested_users": users, "quarantined_user_lines": invalid_lines},
            replace=True,
        )
    return read_table(spark, target, "ingested_users", users.schema)


def csv_list_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Ingest list CSV files, store the rows that meet the constraints, and return each valid line's ``status``."""
    target = target or create_scratch_folder(spark, "ingest")
    column_exprs = {
        "id": col("id").cast("bigint"),
        "title": col("title"),
        "created_at": _parse_epoch_timestamp("created_at"),
        "creator_id": col("creator_id").cast("bigint"),
    }
    lines = (
        read_lines(spark, files)
        if files
        else read_table(spark, source, "list_csv_lines")
    )
    lists, invalid_lines = parse_lines(lines, LIST_FIELDS, column_exprs)
    parents = {USER: read_table(spark, source, "app_users")}
    validated = materialize(
        with_load_outcome(lists, LIST, lists.limit(0), parents, order="line_id")
    )
    is_loaded = col("outcome") == OUTCOME_LOADED
    rejected = (
        validated.filter(~is_loaded)
        .withColumnRenamed("outcome", "reason")
        .select(*QUARANTINE_COLUMNS)
    )
    tables = {
        "ingested_lists": validated.filter(is_loaded).select("line_id", *column_exprs),
        "quarantined_list_lines": invalid_lines.unionByName(rejected),
    }
    write_tables(spark, target, tables, replace=True)
    return validated.select(
        "line_id",
        *column_exprs,
        when(is_loaded, "ok").otherwise(col("outcome")).alias("status"),
    )


def csv_todo_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the todo table as a folder of CSV files, and return the rows read back from them."""
    target = target or create_scratch_folder(spark, "export")
    write_csv(read_table(spark, source, "app_todos"), target)
    return read_csv(spark, target, TODO.schema)


def parse_lines(
    lines: DataFrame,
    field_patterns: Mapping[str, str | None],
    column_exprs: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Validate lines against ``field_patterns``; return the valid rows as ``column_exprs``, and the invalid lines."""
    tokenized = lines.filter(col("line") != "").withColumn(
        "fields", split_raw_fields(col("line"))
    )
    extracted = tokenized.withColumns(
        {
            name: unquote_field(get("fields", index))
            for index, name in enumerate(field_patterns)
        }
    )
    reason = (
        when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") != len(field_patterns), "wrong_field_count")
        .when(array(*field_patterns) == lit(list(field_patterns)), "header")
    )
    for name, pattern in field_patterns.items():
        reason = reason.when(col(name) == "", f"empty_{name}")
        if pattern:
            reason = reason.when(~col(name).rlike(rf"\A(?:{pattern})\z"), f"bad_{name}")
    is_valid = col("reason").isNull()
    typed_columns = (
        when(is_valid, expr).alias(name) for name, expr in column_exprs.items()
    )
    # Materialize before filtering, so that each line is regex-matched once rather than once per condition.
    parsed = materialize(
        extracted.withColumn("reason", reason).select(
            *QUARANTINE_COLUMNS, *typed_columns
        )
    )
    return parsed.filter(is_valid).drop("reason"), parsed.filter(
        col("reason") != "header"
    ).select(*QUARANTINE_COLUMNS)


def _parse_epoch_timestamp(field: str) -> Column:
    return from_epoch_seconds(col(field).cast("bigint"))
