"""Detect automated (bot) accounts and filter them out of the app tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    median,
    pmod,
    second,
    unix_date,
    when,
)

from tallyhouse.defaults import TODAY
from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.kpis.report import kpi_report
from tallyhouse.schemas import ENTITIES, USER
from tallyhouse.session import small_tasks
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_before, read_table

# Min-max scaling bounds for each automation signal: it scores 0 at the lower bound and 1 at the upper.
SIGNAL_RANGES = {
    "volume_ratio": (3.0, 20.0),
    "simultaneous_share": (0.1, 0.5),
    "clockwork_share": (0.2, 0.8),
    "sleepless_share": (0.4, 0.9),
}

# Shrinkage prior: the score is halved for an account with this many todos, since small samples are noisy.
PRIOR_TODOS = 30

# Minimum score for an account to be flagged as automated: about two signals at full strength.
AUTOMATION_THRESHOLD = 0.4


def detect_automated_accounts(
    spark: SparkSession, source: Source, *, threshold: float = AUTOMATION_THRESHOLD
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for every account and unknown creator, along with the signals it averages.

    - ``volume_ratio``: todos per active day, relative to the median account.
    - ``simultaneous_share``: share of todos with the same timestamp as an earlier one, typical of bulk imports.
    - ``clockwork_share``: share of timestamps on the account's most frequent second of the minute, typical
      of scheduled jobs.
    - ``sleepless_share``: activity in the least active six-hour window, scaled so a uniform distribution gives 1.
      The window is chosen per account, to avoid false positives for night workers and other time zones.
    """
    todos = read_table(spark, source, "app_todos")
    # Nearly every todo has a distinct timestamp, and each is unpivoted into three rows: day, hour and second.
    with small_tasks(spark, todos.count(), fan_out=3):
        features = materialize(_compute_timing_features(todos))
    todos_per_day = col("todos") / col("active_days")
    # An exact median holds every distinct value in memory, so round first to reduce cardinality.
    (median_per_day,) = features.agg(median(F.round(todos_per_day, 1))).first()
    scaled_signals = (
        _scale_signal(signal, *bounds) for signal, bounds in SIGNAL_RANGES.items()
    )
    accounts = read_table(spark, source, "app_users").select(
        col("id").alias("user_id"), "user_name"
    )
    return (
        accounts.join(
            features.withColumn(
                "volume_ratio", todos_per_day / lit(median_per_day or 1.0)
            ),
            "user_id",
            "full",
        )
        .fillna(0)
        .select("user_id", "user_name", "todos", "active_days", *SIGNAL_RANGES)
        .withColumn(
            "score",
            sum(scaled_signals)
            / len(SIGNAL_RANGES)
            * col("todos")
            / (col("todos") + PRIOR_TODOS),
        )
        .withColumn("is_automated", col("score") >= threshold)
    )


def kpi_report_without_automated(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    threshold: float = AUTOMATION_THRESHOLD
) -> DataFrame:
    """Compute the KPI report, excluding automated accounts and everything they created."""
    row_count = sum(
        read_table(spark, source, table).count() for table in ("app_users", "app_todos")
    )
    with small_tasks(spark, row_count):
        filtered_source = exclude_automated_accounts(spark, source, threshold, today)
        return materialize(kpi_report(spark, filtered_source, today=today))


def exclude_automated_accounts(
    spark: SparkSession,
    source: Source,
    threshold: float = AUTOMATION_THRESHOLD,
    today: date = date.max,
) -> Source:
    """Return the app tables without automated accounts or anything they created, as a source for other jobs.

    Accounts are scored only on activity before ``today``, so later todos don't change a backfilled report.
    """
    historical_tables = {
        entity.table: read_before(spark, source, entity, today) for entity in ENTITIES
    }
    scored_accounts = detect_automated_accounts(
        spark, historical_tables, threshold=threshold
    )
    automated_ids = materialize(
        scored_accounts.filter("is_automated").select("user_id")
    )
    tables = {}
    for entity in ENTITIES:
        df = read_table(spark, source, entity.table)
        join_key = "id" if entity is USER else "creator_id"
        tables[entity.table] = lookup(
            df, automated_ids.toDF(join_key), [join_key], "left_anti"
        )
    return tables


def _scale_signal(signal: str, low: float, high: float) -> Column:
    return least(greatest((col(signal) - low) / (high - low), lit(0)), lit(1))


def _compute_timing_features(todos: DataFrame) -> DataFrame:
    """Compute each creator's volume and timing features from counts per day, hour and second, without sorting."""
    timestamp_counts = todos.groupBy(
        col("creator_id").alias("user_id"), "created_at"
    ).agg(count("*").alias("todos"))
    time_parts = {
        "day": unix_date(truncate_to_day("created_at")),
        "hour": hour("created_at"),
        "second": second("created_at"),
    }
    histograms = (
        timestamp_counts.withColumns(time_parts)
        .unpivot(["user_id", "todos"], list(time_parts), "dial", "reading")
        .groupBy("user_id", "dial", "reading")
        .agg(count("*").alias("moments"), F.sum("todos").alias("todos"))
    )

    def get_part_value(time_part: str, column: str) -> Column:
        return when(col("dial") == time_part, col(column))

    six_hour_counts = (
        F.sum(
            when(
                pmod(get_part_value("hour", "reading") - start_hour, lit(24)) < 6,
                col("moments"),
            ).otherwise(0)
        )
        for start_hour in range(24)
    )
    total_todos = F.sum(get_part_value("day", "todos"))
    distinct_timestamps = F.sum(get_part_value("day", "moments"))
    return histograms.groupBy("user_id").agg(
        total_todos.alias("todos"),
        count(get_part_value("day", "reading")).alias("active_days"),
        (1 - distinct_timestamps / total_todos).alias("simultaneous_share"),
        (F.max(get_part_value("second", "moments")) / distinct_timestamps).alias(
            "clockwork_share"
        ),
        (4 * least(*six_hour_counts) / distinct_timestamps).alias("sleepless_share"),
    )
