"""Churn prediction for active users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    desc,
    floor,
    lead,
    lit,
    log1p,
)

from tallyhouse.defaults import ACTIVE_DAYS, TODAY
from tallyhouse.functions.dates import subtract_days
from tallyhouse.operators.activity import count_todos_per_day
from tallyhouse.plans.models.fitting import Features, fit_probability
from tallyhouse.schemas import TODO
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_before


def predict_churn(
    spark: SparkSession,
    source: Source,
    *,
    cut_off: date = subtract_days(TODAY, ACTIVE_DAYS),
    days: int = ACTIVE_DAYS
) -> DataFrame:
    """Predict the churn probability of each user active in the ``days`` days before ``cut_off``.

    A user churns by creating no todo in the ``days`` days starting at the cutoff. Earlier history is split
    into periods of that length. Each active user period is a training example, labeled by whether the next
    period was inactive. Todos from the cutoff onward are read only for the ground truth column ``churned``.
    """
    periods = materialize(
        _build_user_periods(read_before(spark, source, TODO, cut_off), cut_off, days)
    )
    probability = fit_probability(
        periods.filter(col("period") > 0), "left_after", _build_features()
    )
    retained_users = (
        read_before(spark, source, TODO, cut_off + timedelta(days=days), days)
        .select(col("creator_id").alias("user_id"), lit(True).alias("stayed"))
        .distinct()
    )
    users = periods.filter(col("period") == 0).join(retained_users, "user_id", "left")
    return users.select(
        "user_id",
        "idle_days",
        col("stayed").isNull().alias("churned"),
        probability.alias("churn_probability"),
    )


def _build_user_periods(todos: DataFrame, cut_off: date, days: int) -> DataFrame:
    """Compute user metrics as of the end of each active period, counting back from ``period`` 0 at the cutoff."""
    age = date_diff(lit(cut_off), "date") - 1
    periods = (
        count_todos_per_day(todos)
        .withColumn("age", age)
        .repartition("user_id")
        .groupBy("user_id", floor(col("age") / days).alias("period"))
        .agg(
            (F.min("age") % days + 1).alias("idle_days"),
            F.max("age").alias("oldest_age"),
            count("*").alias("active_days"),
            count_if(col("age") % days < 7).alias("last_week_days"),
            F.sum("todo_count").alias("todos"),
        )
    )
    history_window = Window.partitionBy("user_id").orderBy(desc("period"))
    return periods.withColumns(
        {
            "tenure_days": F.max("oldest_age").over(history_window)
            + 1
            - col("period") * days,
            "lifetime_active_days": F.sum("active_days").over(history_window),
            "quarter_active_days": F.sum("active_days").over(
                history_window.rangeBetween(-2, 0)
            ),
            "left_after": ~lead("period")
            .over(history_window)
            .eqNullSafe(col("period") - 1),
        }
    )


def _build_features() -> Features:
    count_columns = (
        "idle_days",
        "active_days",
        "last_week_days",
        "todos",
        "tenure_days",
        "lifetime_active_days",
        "quarter_active_days",
    )
    activity_rate = col("lifetime_active_days") / (
        col("tenure_days") - col("idle_days") + 7
    )
    return {
        **{name: log1p(name) for name in count_columns},
        "plain_idle_days": col("idle_days"),
        "missed_visits": log1p(col("idle_days") * activity_rate),
    }
