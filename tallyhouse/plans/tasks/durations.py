"""Statistics on the time from todo creation to completion."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from tallyhouse.functions.dates import interval_to_hours, truncate_to_month
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.tables import Source, read_table

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def time_to_finish(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of hours to finish a todo, by list title."""
    todos = _read_finished_todos(spark, source).select("id", "list_id", "hours")
    titles = read_table(spark, source, "app_lists").select(
        col("id").alias("list_id"), "title"
    )
    quantiles = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    summary = exact_quantiles(
        lookup(todos, titles, ["list_id"], "inner"),
        "title",
        "hours",
        quantiles,
        bin_width=1 / 60,
    )
    return summary.select(
        "title",
        col("count").alias("todos"),
        col("mean").alias("mean_hours"),
        *quantiles
    )


def approx_time_to_finish(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate percentiles of hours to finish a todo, by creation month, in a single pass."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    percentiles = percentile_approx(
        "hours", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        _read_finished_todos(spark, source)
        .groupBy(truncate_to_month("created_at").alias("month"))
        .agg(
            count("*").alias("todos"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def _read_finished_todos(spark: SparkSession, source: Source) -> DataFrame:
    """Read finished todos with ``finished_at >= created_at`` and add their duration in ``hours``."""
    todos = read_table(spark, source, "app_todos")
    valid_todos = todos.filter(
        col("is_finished") & (col("finished_at") >= col("created_at"))
    )
    return valid_todos.withColumn(
        "hours", interval_to_hours(col("finished_at") - col("created_at"))
    )
