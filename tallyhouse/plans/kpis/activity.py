"""User activity input for the KPIs, read from the raw todos or from a pre-aggregated daily mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.dates import subtract_days
from tallyhouse.plans.marts.refresh import DAILY_TABLE
from tallyhouse.schemas import TODO
from tallyhouse.sources.tables import Source, read_before


def read_activity(
    spark: SparkSession,
    source: Source,
    mart: str | None,
    today: date,
    days: int | None = None,
) -> DataFrame:
    """Return activity rows of ``creator_id`` and ``created_at``, with ``todos`` and ``finished`` counts.

    The rows cover all days before today, or only the last ``days``. If ``mart`` names a catalog table,
    only its partitions for those days are read. The nightly mart has no reliable finished count, so
    ``finished`` is null when reading from it; the corrected mart provides one.
    """
    if mart is None:
        todos = read_before(spark, source, TODO, today, days)
        activity = todos.select(
            "creator_id", "created_at", lit(1), col("is_finished").cast("int")
        )
    else:
        mart_df = spark.table(mart).filter(col("date") < today)
        mart_df = (
            mart_df
            if days is None
            else mart_df.filter(col("date") >= subtract_days(today, days))
        )
        is_nightly = mart.rpartition(".")[2].lower() == DAILY_TABLE
        activity = mart_df.select(
            "user_id",
            "date",
            "todo_count",
            when(lit(not is_nightly), col("finished_count")),
        )
    return activity.toDF("creator_id", "created_at", "todos", "finished")
