"""Load staged users, lists and todos into a ``target`` folder of app tables.

``source`` holds the staged tables, and the app tables that seed a new target. All rows are validated
before any are appended, and parent tables are appended before their children. Loads are idempotent:
the load ID is a fingerprint of the staged data, so a rerun, even after an interruption, appends no
duplicates and returns the same report.
"""

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, count_if, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import OUTCOME_LOADED, with_load_outcome
from tallyhouse.operators.frames import stack
from tallyhouse.operators.skew import lookup
from tallyhouse.schemas import BOOL, ENTITIES, LONG, TEXT, Entity, columns
from tallyhouse.sources.appends import append_once
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.tables import Source, read_table, table_path

BATCH_REPORT_SCHEMA = columns(
    batch_id=LONG,
    user_rows=LONG,
    list_rows=LONG,
    todo_rows=LONG,
    bad_rows=LONG,
    loaded=BOOL,
)
ROW_REPORT_SCHEMA = columns(table_name=TEXT, row_no=LONG, outcome=TEXT)

EntityTables = Mapping[Entity, DataFrame]
ValidationResult = tuple[dict[str, DataFrame], DataFrame]
"""The rows to append, keyed by table name, and the validation report."""


def load_app_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append each staged batch in full, or reject it if any row is invalid; return one report row per batch.

    A foreign key may reference a stored parent row or one in the same batch.
    """
    return _run_load(
        spark, source, target, _validate_by_batch, "batch_report", BATCH_REPORT_SCHEMA
    )


def load_with_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the valid staged rows, quarantine the rest, and return each row's outcome.

    A foreign key may reference a stored or newly loaded parent, so rejections cascade from user to list to todo.
    """
    return _run_load(
        spark, source, target, _validate_by_row, "row_report", ROW_REPORT_SCHEMA
    )


def _initialise_app_tables(spark: SparkSession, source: Source, target: str) -> None:
    """Copy the source's app tables into the target if they don't exist there yet."""
    fs = FileSystem(spark, target)

    def read_missing_tables() -> dict[str, DataFrame]:
        missing_tables = (
            entity.table
            for entity in ENTITIES
            if not fs.exists(table_path(target, entity.table))
        )
        return {name: read_table(spark, source, name) for name in missing_tables}

    append_once(spark, target, "start", read_missing_tables)


def _validate_by_batch(staged: EntityTables, stored: EntityTables) -> ValidationResult:
    outcomes = stack(
        with_load_outcome(
            df, entity, stored[entity], stored, batch_parents=staged
        ).select("batch_id", "outcome", lit(entity.name).alias("entity"))
        for entity, df in staged.items()
    )
    counts = outcomes.groupBy("batch_id").agg(
        *(
            count_if(col("entity") == entity.name).alias(f"{entity.name}_rows")
            for entity in staged
        ),
        count_if(col("outcome") != OUTCOME_LOADED).alias("bad_rows"),
    )
    report = materialize(counts.withColumn("loaded", col("bad_rows") == 0))
    valid_batch_ids = report.filter("loaded").select("batch_id")
    accepted = {
        entity.table: lookup(df, valid_batch_ids, ["batch_id"], "left_semi").select(
            *entity.schema.names
        )
        for entity, df in staged.items()
    }
    return accepted, report


def _validate_by_row(staged: EntityTables, stored: EntityTables) -> ValidationResult:
    accepted = {}
    rejected = {}
    reports = []
    parents = {}
    for entity, df in staged.items():
        validated = materialize(with_load_outcome(df, entity, stored[entity], parents))
        accepted[entity.table] = validated.filter(
            col("outcome") == OUTCOME_LOADED
        ).select(*entity.schema.names)
        rejected[entity.quarantine_table] = validated.filter(
            col("outcome") != OUTCOME_LOADED
        )
        reports.append(
            validated.select(
                lit(entity.staged_table).alias("table_name"), "row_no", "outcome"
            )
        )
        parents[entity] = stored[entity].unionByName(accepted[entity.table])
    return accepted | rejected, stack(reports)


def _run_load(
    spark: SparkSession,
    source: Source,
    target: str | None,
    validate: Callable[[EntityTables, EntityTables], ValidationResult],
    report_table: str,
    report_schema: StructType,
) -> DataFrame:
    target = target or create_scratch_folder(spark, "app")
    staged = {
        entity: read_table(spark, source, entity.staged_table) for entity in ENTITIES
    }
    load_id = f"{report_table}-{_compute_fingerprint(staged)}"

    def build_validated_tables() -> dict[str, DataFrame]:
        tables, report = validate(
            staged,
            {entity: read_table(spark, target, entity.table) for entity in ENTITIES},
        )
        return {**tables, report_table: report.withColumn("load", lit(load_id))}

    _initialise_app_tables(spark, source, target)
    append_once(spark, target, load_id, build_validated_tables)
    reports = read_table(spark, target, report_table, columns(report_schema, load=TEXT))
    return reports.filter(col("load") == load_id).drop("load")


def _compute_fingerprint(staged: EntityTables) -> str:
    """Compute a content hash of the staged rows that is independent of row order and file layout."""
    # xxhash64 skips nulls, so the null flags are needed to detect a value shifting into an adjacent null column.
    hashes = stack(
        df.select(
            xxhash64(lit(entity.name), "*", *map(isnull, df.columns)).alias("hash")
        )
        for entity, df in staged.items()
    )
    checksum = hashes.agg(count("*"), bit_xor("hash")).first()
    return hashlib.sha256(repr(tuple(checksum)).encode()).hexdigest()[:20]
