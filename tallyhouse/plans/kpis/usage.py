"""Usage KPIs: lists and todos per user, and completion rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from tallyhouse.defaults import TODAY
from tallyhouse.operators.frames import combine_aggregates
from tallyhouse.plans.kpis.activity import read_activity
from tallyhouse.schemas import LIST, TODO, USER, Entity
from tallyhouse.sources.tables import Source, read_before


def avg_lists_per_user(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute the average number of lists per registered user, including empty lists and users with no lists."""
    counts = combine_aggregates(
        count_created_before(spark, source, USER, today),
        count_created_before(spark, source, LIST, today),
    )
    return counts.withColumn("avg_lists", try_divide("lists", "users"))


def avg_todos_per_user(
    spark: SparkSession, source: Source, *, today: date = TODAY, mart: str | None = None
) -> DataFrame:
    """Compute the average number of todos per registered user, including users with no todos."""
    todo_count = read_activity(spark, source, mart, today).agg(
        coalesce(F.sum("todos"), lit(0)).alias("todos")
    )
    counts = combine_aggregates(
        count_created_before(spark, source, USER, today), todo_count
    )
    return counts.withColumn("avg_todos", try_divide("todos", "users"))


def list_completion_pct(
    spark: SparkSession, source: Source, *, today: date = TODAY
) -> DataFrame:
    """Compute the percentage of finished todos in each list, which is null for an empty list."""
    counts = (
        read_before(spark, source, TODO, today)
        .groupBy("list_id")
        .agg(count("*").alias("todos"), count_if("is_finished").alias("finished"))
    )
    return (
        read_before(spark, source, LIST, today)
        .select(col("id").alias("list_id"))
        .join(counts, "list_id", "left")
        .fillna(0, ["todos", "finished"])
        .withColumn("pct", try_divide(100 * col("finished"), "todos"))
    )


def count_created_before(
    spark: SparkSession, source: Source, entity: Entity, today: date
) -> DataFrame:
    """Return one row with the number of ``users``, ``lists`` or ``todos`` created before today."""
    return read_before(spark, source, entity, today).agg(
        count("*").alias(f"{entity.name}s")
    )
