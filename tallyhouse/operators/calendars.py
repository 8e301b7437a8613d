"""Daily time series with one row per day. Their size depends on the date range, not on data volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit

from tallyhouse.operators.frames import stack


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one ``date`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )


def compute_daily_totals(
    counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum all other columns by ``date``, zero-filling days in the range that have no data.

    Days before the range are kept, because running totals need them.
    """
    filled_df = stack(
        [
            counts.filter(col("date") <= end_date),
            build_date_spine(counts.sparkSession, start_date, end_date),
        ]
    )
    measures = [name for name in counts.columns if name != "date"]
    return filled_df.groupBy("date").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in measures)
    )


def running_total_by_date(column: Column | str) -> Column:
    """Return the running total by ``date``. The window is unpartitioned, so aggregate to one row per day first."""
    return F.sum(column).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
