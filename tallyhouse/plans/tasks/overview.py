"""Reporting views over the app tables for ad hoc analysis and dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.frames import stack
from tallyhouse.operators.parents import with_list_and_creator
from tallyhouse.schemas import LIST, TODO, USER, Entity
from tallyhouse.sources.tables import Source, read_table

GRAINS = ("day", "week", "month", "year")


def preview_head(
    spark: SparkSession,
    source: Source,
    *,
    users: int = 5,
    lists: int = 20,
    todos: int = 50
) -> DataFrame:
    """Return the first rows of each app table, ordered by id."""

    def preview_entity(entity: Entity, limit: int) -> DataFrame:
        head_df = read_table(spark, source, entity.table).orderBy("id").limit(limit)
        return head_df.select(
            lit(entity.name).alias("entity"),
            row_number().over(Window.orderBy("id")).alias("position"),
            "id",
            col(entity.label).alias("label"),
            col(entity.created).alias("created_at"),
        )

    return stack(
        [
            preview_entity(USER, users),
            preview_entity(LIST, lists),
            preview_entity(TODO, todos),
        ]
    )


def todo_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return one denormalized row per todo, joined with its list, the list's owner and the todo's creator."""
    todos = read_table(spark, source, "app_todos").select(
        col("id").alias("todo_id"), "created_at", "is_finished", "creator_id", "list_id"
    )
    df = with_list_and_creator(
        todos,
        read_table(spark, source, "app_lists"),
        read_table(spark, source, "app_users"),
    )
    return df.withColumn("on_own_list", col("owner_id") == col("creator_id"))


def activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count todos, finished todos, distinct users and distinct lists by day, week, month and year.

    Todos are pre-aggregated to one row per day for each user and each list. A row is the first in a
    period if the previous active day of that user or list precedes the period. This turns distinct
    counts into sums, so only the daily totals have to be exploded across the four grains.
    """
    daily_activity_df = (
        read_table(spark, source, "app_todos")
        .withColumn("date", truncate_to_day("created_at"))
        .unpivot(["date", "is_finished"], ["creator_id", "list_id"], "kind", "member")
        .groupBy((col("kind") == "creator_id").alias("is_user"), "member", "date")
        .agg(count("*").alias("todos"), count_if("is_finished").alias("finished"))
        .withColumn(
            "previous",
            lag("date").over(Window.partitionBy("is_user", "member").orderBy("date")),
        )
    )
    starts = {
        grain: col("date") if grain == "day" else trunc("date", grain)
        for grain in GRAINS
    }
    daily_totals_df = daily_activity_df.groupBy("is_user", "date").agg(
        F.sum("todos").alias("todos"),
        F.sum("finished").alias("finished"),
        *(
            (count("*") - count_if(col("previous") >= start)).alias(grain)
            for grain, start in starts.items()
        ),
    )
    period_structs = (
        struct(
            lit(grain).alias("grain"),
            start.alias("period_start"),
            col(grain).alias("newcomers"),
        )
        for grain, start in starts.items()
    )
    is_user = col("is_user")
    return (
        daily_totals_df.select(
            "is_user", "todos", "finished", inline(array(*period_structs))
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum(when(is_user, col("todos"))).alias("todos"),
            F.sum(when(is_user, col("finished"))).alias("finished"),
            F.sum(when(is_user, col("newcomers"))).alias("active_users"),
            F.sum(when(~is_user, col("newcomers"))).alias("lists"),
        )
    )
