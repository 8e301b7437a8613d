"""Sample the source tables for development while preserving referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.defaults import SEED
from tallyhouse.functions.draws import Dice
from tallyhouse.operators.frames import stack
from tallyhouse.operators.skew import lookup
from tallyhouse.schemas import BOOL, ENTITIES, LIST, LONG, TODO, USER, Entity, columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.tables import Source, read_table, write_tables


def sample_app_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = SEED
) -> DataFrame:
    """Write a ``fraction`` of the users, their lists and todos, and any referenced parent rows to a new ``target``.

    The extra parent rows have ``drawn`` set to false. They are other users' lists referenced by sampled
    todos, and the owners of those lists. Returns the ids in the sample.
    """
    target = target or create_scratch_folder(spark, "sample")
    users, lists, todos = (
        read_table(spark, source, entity.table) for entity in ENTITIES
    )

    def is_sampled(user_id_column: str) -> Column:
        return Dice(seed, "sample", user_id_column).chance("drawn", fraction)

    def filter_by_sampled_creators(df: DataFrame) -> DataFrame:
        # Sampling is deterministic by id, so most rows are filtered at scan time; the join only drops orphaned rows.
        creators = sampled_users.select(col("id").alias("creator_id"))
        return materialize(
            lookup(
                df.filter(is_sampled("creator_id")),
                creators,
                ["creator_id"],
                "left_semi",
            )
        )

    with scratch_scope():
        sampled_users = users.filter(is_sampled("id"))
        sampled_lists, sampled_todos = run_concurrently(
            spark, filter_by_sampled_creators, [lists, todos]
        )
        parent_lists = materialize(
            _find_missing_parents(lists, sampled_lists, sampled_todos, "list_id")
        )
        parent_users = _find_missing_parents(
            users, sampled_users, parent_lists, "creator_id"
        )
        tables = {
            USER.table: _with_sample_flag(USER, sampled_users, True).union(
                _with_sample_flag(USER, parent_users, False)
            ),
            LIST.table: _with_sample_flag(LIST, sampled_lists, True).union(
                _with_sample_flag(LIST, parent_lists, False)
            ),
            TODO.table: _with_sample_flag(TODO, sampled_todos, True),
        }
        write_tables(spark, target, tables)
    ids_by_entity = {
        entity.name: read_table(
            spark, target, entity.table, columns(id=LONG, drawn=BOOL)
        )
        for entity in ENTITIES
    }
    return stack(
        df.select(lit(name).alias("entity"), "*") for name, df in ids_by_entity.items()
    )


def _with_sample_flag(entity: Entity, df: DataFrame, is_sampled: bool) -> DataFrame:
    return df.select(*entity.schema.names, lit(is_sampled).alias("drawn"))


def _find_missing_parents(
    parents: DataFrame,
    sampled_parents: DataFrame,
    children: DataFrame,
    foreign_key: str,
) -> DataFrame:
    missing_ids = (
        children.select(col(foreign_key).alias("id"))
        .distinct()
        .join(sampled_parents.select("id"), "id", "left_anti")
    )
    return parents.join(missing_ids, "id", "left_semi")
