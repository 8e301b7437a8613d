"""Health metrics for the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.ordered import accumulate, split_hot_keys
from tallyhouse.sources.tables import Source, read_table


def audit_feed_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Report late, duplicate and out-of-order events in the todo change feed by arrival date.

    ``oldest_day`` is the earliest date that a refresh must reprocess to apply that day's arrivals.
    """
    deliveries = read_table(spark, source, "todo_changes").select(
        "id",
        "change_id",
        "arrived_at",
        (truncate_to_day("arrived_at") > truncate_to_day("changed_at")).alias(
            "is_late"
        ),
        truncate_to_day("created_at").alias("created_on"),
    )
    deliveries = split_hot_keys(deliveries, ["id"], col("change_id"))
    changes = deliveries.groupBy(*deliveries.columns).agg(count("*").alias("copies"))
    changes = accumulate(
        changes,
        ["id"],
        ["change_id"],
        backwards=True,
        newer_arrival=(F.min, col("arrived_at")),
    )
    return changes.groupBy(truncate_to_day("arrived_at").alias("date")).agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("changes"),
        count_if("is_late").alias("late"),
        count_if(col("newer_arrival") < col("arrived_at")).alias("overtaken"),
        F.min("created_on").alias("oldest_day"),
    )
