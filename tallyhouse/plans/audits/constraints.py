"""Checks for constraint violations that would occur if the staged rows were appended to the app's database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, count, count_if, lit, when

from tallyhouse.operators.frames import stack
from tallyhouse.operators.skew import semi_join
from tallyhouse.schemas import APP_ID_RANGE, ENTITIES, USER, Entity
from tallyhouse.session import small_tasks
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_table


def audit_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each required column of the staged tables."""

    def count_nulls(entity: Entity) -> DataFrame:
        counts = read_table(spark, source, entity.staged_table).agg(
            count("*").alias("row_count"),
            *((count("*") - count(name)).alias(name) for name in entity.required)
        )
        return counts.unpivot(
            "row_count", entity.required, "column_name", "null_count"
        ).select(
            lit(entity.staged_table).alias("table_name"),
            "column_name",
            "null_count",
            "row_count",
        )

    return stack(map(count_nulls, ENTITIES))


def audit_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate or null ids, with their stored and staged row counts."""
    ids = stack(
        _read_stored_and_staged(spark, source, entity).select(
            lit(entity.name).alias("entity"), "id", "is_staged"
        )
        for entity in ENTITIES
    )
    counts = _count_occurrences(ids, "entity", "id")
    return counts.filter(
        col("id").isNull() | (col("stored_rows") + col("staged_rows") > 1)
    )


def audit_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate user names and emails across stored and staged rows, using exact matching."""
    values = _read_stored_and_staged(spark, source, USER).unpivot(
        "is_staged", list(USER.unique), "column_name", "value"
    )
    counts = _count_occurrences(
        values.filter(col("value").isNotNull()), "column_name", "value"
    )
    return counts.filter(col("stored_rows") + col("staged_rows") > 1)


def audit_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report stored and staged lists and todos that reference a nonexistent creator or list.

    Stored rows are identified by id. Staged rows are identified by ``row_no`` and may also reference any
    staged parent. Each distinct foreign key is checked once, and only unmatched keys are joined back to their rows.
    """

    def find_orphans(
        table: str, key_col: str, fk_col: str, parents: DataFrame
    ) -> DataFrame:
        children = (
            read_table(spark, source, table)
            .select(key_col, fk_col)
            .toDF("row_key", "missing_id")
            .dropna()
        )
        foreign_keys = children.select("missing_id").distinct()
        parent_ids = parents.select(col("id").alias("missing_id"))
        with small_tasks(spark, children.count() + parent_ids.count()):
            missing_ids = materialize(
                foreign_keys.join(parent_ids, "missing_id", "left_anti")
            )
        return semi_join(children, missing_ids).withColumns(
            {"table_name": lit(table), "column_name": lit(fk_col)}
        )

    reports = []
    for entity in ENTITIES:
        for fk_col, parent in entity.parents.items():
            all_parents = _read_stored_and_staged(spark, source, parent)
            reports.append(
                find_orphans(
                    entity.table, "id", fk_col, read_table(spark, source, parent.table)
                )
            )
            reports.append(
                find_orphans(entity.staged_table, "row_no", fk_col, all_parents)
            )
    return stack(reports).select("table_name", "row_key", "column_name", "missing_id")


def audit_type_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Report staged values that exceed the database's type limits: overlong strings and ids beyond 32 bits."""

    def find_limit_violations(entity: Entity) -> DataFrame:
        checks = {
            name: when(~col(name).between(*APP_ID_RANGE), col(name))
            for name in ("id", *entity.parents)
        }
        for name, max_length in entity.max_lengths.items():
            checks[name] = when(
                char_length(name) > max_length, char_length(name).cast("bigint")
            )
        return (
            read_table(spark, source, entity.staged_table)
            .withColumns({"table_name": lit(entity.staged_table), **checks})
            .unpivot(["table_name", "row_no"], list(checks), "column_name", "found")
            .filter(col("found").isNotNull())
        )

    return stack(map(find_limit_violations, ENTITIES))


def _read_stored_and_staged(
    spark: SparkSession, source: Source, entity: Entity
) -> DataFrame:
    return stack(
        read_table(spark, source, table).select(
            *entity.schema.names, lit(is_staged).alias("is_staged")
        )
        for table, is_staged in ((entity.table, False), (entity.staged_table, True))
    )


def _count_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_if(~col("is_staged")).alias("stored_rows"),
        count_if("is_staged").alias("staged_rows"),
    )
