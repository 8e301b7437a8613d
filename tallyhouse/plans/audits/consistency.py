"""Consistency checks for rows that satisfy the database constraints but are logically invalid."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tallyhouse.defaults import TODAY
from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.constraints import any_of
from tallyhouse.operators.frames import stack
from tallyhouse.operators.parents import with_creator, with_list_and_creator
from tallyhouse.operators.tallies import tally
from tallyhouse.schemas import ENTITIES
from tallyhouse.sources.tables import Source, read_table


def audit_time_order(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Report users, lists and todos whose timestamps are out of order, with one row per violated rule.

    A rule is skipped when a timestamp or parent row that it depends on is missing.
    """
    users, lists, todos = (
        read_table(spark, source, entity.table) for entity in ENTITIES
    )
    registered_at = col("registration_dt")
    last_login_at = col("last_login_dt")
    created_at = col("created_at")
    finished_at = col("finished_at")
    user_rules = {
        "user_login_before_registration": last_login_at < registered_at,
        "user_login_after_today": truncate_to_day("last_login_dt") > today,
    }
    list_rules = {
        "list_before_registration": created_at < registered_at,
        "list_after_login": created_at > last_login_at,
    }
    todo_rules = {
        "todo_before_list": created_at < col("list_created_at"),
        "todo_after_login": created_at > last_login_at,
        "finish_before_creation": finished_at < created_at,
        "finish_after_login": finished_at > last_login_at,
    }
    return stack(
        [
            _find_violations(users, user_rules),
            _find_violations(with_creator(lists.drop("title"), users), list_rules),
            _find_violations(
                with_list_and_creator(
                    todos.drop("description", "is_finished"), lists, users
                ),
                todo_rules,
            ),
        ]
    )


def audit_finish_state(spark: SparkSession, source: Source) -> DataFrame:
    """Report todos whose ``is_finished`` flag is inconsistent with ``finished_at``."""
    problem = when(col("is_finished"), "finished_without_time").otherwise(
        "time_without_finish"
    )
    todos = read_table(spark, source, "app_todos").filter(
        col("is_finished") == col("finished_at").isNull()
    )
    return todos.select("id", "creator_id", "finished_at", problem.alias("problem"))


def audit_dim_user(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the nightly and corrected user dimensions, reporting nightly minus corrected per user and column.

    A user present in only one dimension gets a single row for 'user_id': 1 if only in the nightly
    dimension, -1 if only in the corrected one. Both sides are derived from the same pass over the todos.
    """
    list_stats = (
        tally(read_table(spark, source, "app_todos"))
        .groupBy("user_id", "list_id")
        .agg(
            F.max("date").alias("date"),
            (count("*") - 1).alias("counted_again"),
            F.sum(col("todos") - col("finished")).alias("unfinished"),
        )
    )
    creator_stats = list_stats.groupBy("user_id").agg(
        F.max("date").alias("last_todo_date"),
        F.sum("counted_again").alias("counted_again"),
        F.sum("unfinished").alias("unfinished"),
    )
    users = read_table(spark, source, "app_users").select(
        col("id").alias("user_id"), "last_login_dt"
    )
    has_todos = col("unfinished").isNotNull()
    is_registered = col("last_login_dt").isNotNull()
    differences = {
        "user_id": has_todos.cast("bigint") - is_registered.cast("bigint"),
        "last_login_date": date_diff(
            "last_todo_date", truncate_to_day("last_login_dt")
        ).cast("bigint"),
        "total_list": when(is_registered, col("counted_again")),
        "total_finished_todo": when(is_registered, col("unfinished")),
    }
    difference_map = map_from_arrays(
        lit(list(differences)), array(*differences.values())
    )
    return (
        creator_stats.join(users, "user_id", "full")
        .select("user_id", explode(difference_map).alias("column_name", "difference"))
        .filter(col("difference") != 0)
    )


def _find_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    invalid_df = df.filter(any_of(list(rules.values()))).withColumns(dict(rules))
    return (
        invalid_df.unpivot("id", list(rules), "rule", "broken")
        .filter("broken")
        .select("rule", "id")
    )
