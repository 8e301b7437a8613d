"""Frequency and co-occurrence analysis of task names."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    inline,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    translate,
    trim,
)

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.sources.tables import Source, read_table

# With this sketch size, each name's count error is less than 0.05% of the total todo count.
MAX_TRACKED_NAMES = 10_000

# Per-partition sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 1024


def top_tasks_per_month(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return each month's top task names by distinct users, ignoring ASCII case and leading or trailing spaces."""
    normalized_name = translate(
        trim("description"), string.ascii_uppercase, string.ascii_lowercase
    )
    counts = (
        read_table(spark, source, "app_todos")
        .filter(trim("description") != "")
        .groupBy(
            truncate_to_month("created_at").alias("month"),
            normalized_name.alias("task_name"),
        )
        .agg(count_distinct("creator_id").alias("users"), count("*").alias("todos"))
    )
    # Spark applies the rank limit within each partition before shuffling by month.
    rank_window = Window.partitionBy("month").orderBy(
        desc("users"), desc("todos"), "task_name"
    )
    ranked = counts.select(
        "month",
        row_number().over(rank_window).alias("position"),
        "task_name",
        "users",
        "todos",
    )
    return ranked.filter(col("position") <= top)


def approx_frequent_tasks(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Return the descriptions that account for at least ``share`` of all todos, with estimated counts.

    Each partition is summarized in a frequent-items sketch, so the long tail of free text is never
    shuffled. Descriptions slightly below ``share`` may be included, but none below ``0.8 * share``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    threshold = 0.9 * share
    sketch_size = max(MAX_TRACKED_NAMES, int(50 / share))
    num_candidates = int(2 / share)
    merged_sketch = expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch")
    global_summary = (
        read_table(spark, source, "app_todos")
        .select(
            "description", pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group")
        )
        .groupBy("group")
        .agg(
            count("*").alias("todos"),
            expr(f"approx_top_k_accumulate(description, {sketch_size})").alias(
                "sketch"
            ),
        )
        .groupBy(lit("all"))
        .agg(F.sum("todos").alias("todos"), merged_sketch)
    )
    return (
        global_summary.select(
            "todos", inline(expr(f"approx_top_k_estimate(sketch, {num_candidates})"))
        )
        .filter(col("count") >= threshold * col("todos"))
        .select(col("item").alias("description"), col("count").alias("tasks"))
    )


def frequent_task_sets(
    spark: SparkSession, source: Source, *, support: float = 0.01
) -> DataFrame:
    """Find template candidates: description pairs and triples that co-occur in at least ``support`` of the lists."""
    todos = read_table(spark, source, "app_todos")
    itemsets = find_frequent_itemsets(
        todos.select(col("list_id").alias("basket"), col("description").alias("item")),
        support,
    )
    task_columns = (
        get("items", index).alias(f"task_{index + 1}") for index in range(3)
    )
    return itemsets.select(*task_columns, col("baskets").alias("lists"), "support")
