"""Row-level checks for the app's constraints. Unlike a database, Parquet does not enforce them, so run these before writing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, greatest, lit, struct, when

from tallyhouse.operators.frames import stack
from tallyhouse.operators.skew import lookup_all
from tallyhouse.schemas import Entity

OUTCOME_LOADED = "loaded"


class ConstraintError(ValueError):
    """Raised when rows are rejected for violating a constraint."""


def any_of(conditions: Sequence[Column]) -> Column:
    """Return whether any of the conditions is true. The result is never null."""
    return greatest(lit(False), lit(False), *conditions)


def has_null_required_column(entity: Entity) -> Column:
    return any_of([col(col_name).isNull() for col_name in entity.required])


def exceeds_max_length(entity: Entity) -> Column:
    return any_of(
        [
            char_length(col_name) > limit
            for col_name, limit in entity.max_lengths.items()
        ]
    )


def with_load_outcome(
    df: DataFrame,
    entity: Entity,
    existing_df: DataFrame,
    parents: Mapping[Entity, DataFrame],
    *,
    order: str = "row_no",
    batch_parents: Mapping[Entity, DataFrame] | None = None,
) -> DataFrame:
    """Add an ``outcome`` to each new row: the first violation below that applies, or 'loaded' if none does.

    - 'null_value': a required column is null.
    - 'too_long': a string exceeds its maximum length, measured in code points.
    - 'duplicate': its id or another unique value appears in ``existing_df``, or in an earlier row by the
      unique column ``order``, regardless of that row's own outcome.
    - 'no_parent': a foreign key matches neither an ``id`` in ``parents`` nor, if ``batch_parents``
      is given, the ``id`` of a staged parent with the same ``batch_id``.
    """
    lookups = []
    duplicate_conditions = []
    orphan_conditions = []
    for col_name in ("id", *entity.unique):
        lookups.append(
            (_find_conflicting_values(df, existing_df, col_name, order), [col_name])
        )
        conflict = col(f"_claim_{col_name}")
        duplicate_conditions.append(
            conflict["taken"] | (conflict["first"] < col(order))
        )
    for col_name, parent in entity.parents.items():
        lookups.append(
            (
                _mark_parent_ids(parents[parent], col_name, f"_stored_{col_name}"),
                [col_name],
            )
        )
        is_orphan = col(f"_stored_{col_name}").isNull()
        if batch_parents:
            lookups.append(
                (
                    _mark_parent_ids(
                        batch_parents[parent],
                        col_name,
                        f"_staged_{col_name}",
                        "batch_id",
                    ),
                    [col_name, "batch_id"],
                )
            )
            is_orphan &= col(f"_staged_{col_name}").isNull()
        orphan_conditions.append(is_orphan)
    outcome = (
        when(has_null_required_column(entity), "null_value")
        .when(exceeds_max_length(entity), "too_long")
        .when(any_of(duplicate_conditions), "duplicate")
        .when(any_of(orphan_conditions), "no_parent")
        .otherwise(OUTCOME_LOADED)
    )
    return lookup_all(df, lookups).select(*df.columns, outcome.alias("outcome"))


def validate_constraints(
    new_tables: Mapping[Entity, DataFrame], existing_tables: Mapping[Entity, DataFrame]
) -> None:
    """Raise a ``ConstraintError`` if appending all new rows to the existing tables would violate a constraint.

    Per-row outcomes are not needed, so only distinct values are shuffled and nothing is joined back.
    """
    checks = []

    def add_check(df: DataFrame, is_violation: Column, message: str) -> None:
        # Flag rather than filter: predicate pushdown would re-evaluate computed columns many times.
        checks.append(df.select(when(is_violation, message).alias("fault")))

    for entity, df in new_tables.items():
        add_check(
            df,
            has_null_required_column(entity) | exceeds_max_length(entity),
            f"{entity.table} lacks a value or has too long a text",
        )
        for col_name in ("id", *entity.unique):
            is_duplicate = (col("own") > 0) & (col("own") + col("others") > 1)
            add_check(
                _count_occurrences(df, existing_tables[entity], col_name),
                is_duplicate,
                f"{entity.table}.{col_name} is repeated or already stored",
            )
        for col_name, parent in entity.parents.items():
            parent_ids = stack(
                tables[parent].select(col("id").alias(col_name))
                for tables in (new_tables, existing_tables)
            )
            add_check(
                _count_occurrences(df, parent_ids, col_name),
                col("others") == 0,
                f"{entity.table}.{col_name} has no parent",
            )
    counts = stack(checks).groupBy("fault").count().collect()
    if violations := sorted(
        f"{message} ({count} times)" for message, count in counts if message
    ):
        raise ConstraintError("; ".join(violations))


def _count_occurrences(df: DataFrame, other_df: DataFrame, col_name: str) -> DataFrame:
    """Count the occurrences of each column value in ``df`` (as ``own``) and in ``other_df`` (as ``others``)."""
    values = stack(
        [
            df.select(col_name, lit(1).alias("own")),
            other_df.select(col_name, lit(1).alias("others")),
        ]
    )
    return values.groupBy(col_name).agg(
        F.count("own").alias("own"), F.count("others").alias("others")
    )


def _find_conflicting_values(
    df: DataFrame, existing_df: DataFrame, col_name: str, order: str
) -> DataFrame:
    """Return the typically few values that already exist or are duplicated in ``df``, with each duplicate's first occurrence."""
    value_counts = (
        df.filter(col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(F.min(order).alias("first"), F.count("*").alias("n"))
    )
    existing_values = (
        existing_df.select(col_name)
        .join(value_counts, col_name, "left_semi")
        .select(col_name, lit(True).alias("taken"))
    )
    return (
        value_counts.filter(col("n") > 1)
        .unionByName(existing_values, allowMissingColumns=True)
        .groupBy(col_name)
        .agg(
            struct(F.max("taken").alias("taken"), F.min("first").alias("first")).alias(
                f"_claim_{col_name}"
            )
        )
    )


def _mark_parent_ids(
    parent_df: DataFrame, foreign_key: str, marker_col: str, *scope_cols: str
) -> DataFrame:
    parent_ids = parent_df.select(col("id").alias(foreign_key), *scope_cols)
    # Stored ids are unique, but batch ids have not been validated yet and must be deduplicated.
    return (parent_ids.distinct() if scope_cols else parent_ids).withColumn(
        marker_col, lit(True)
    )
