"""Forecasting of daily active users."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_diff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    weekday,
)

from tallyhouse.defaults import TODAY
from tallyhouse.functions.dates import subtract_days
from tallyhouse.operators.activity import active_days
from tallyhouse.operators.calendars import compute_daily_totals
from tallyhouse.plans.models.fitting import COEFFICIENT_DIGITS
from tallyhouse.schemas import TODO
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_before

HALF_LIFE_DAYS = 28

# Ridge penalties, in equivalent days of observations. They prevent extreme trend estimates on a short history.
TREND_PENALTY = 0.1
WEEKDAY_PENALTY = 0.001


def forecast_active_users(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = subtract_days(TODAY, 14),
    days: int = 14,
) -> DataFrame:
    """Forecast daily active users for ``days`` days from ``first_day``, alongside the actual counts.

    The log of the daily count is regressed on a linear trend and day-of-week effects. Training uses all
    days strictly before ``first_day``, with exponentially decaying weights that favor recent days.
    """
    end = first_day + timedelta(days=days)
    counts = materialize(
        active_days(read_before(spark, source, TODO, end)).groupBy("date").count()
    )
    (start,) = counts.agg(least(F.min("date"), lit(first_day))).first()
    series = compute_daily_totals(counts, start, subtract_days(end, 1))

    scaled_time = date_diff("date", lit(first_day)) / HALF_LIFE_DAYS
    features = [
        lit(1.0),
        scaled_time,
        *((weekday("date") == day).cast("double") for day in range(7)),
    ]
    history = series.filter(col("date") < first_day)
    penalties = [0, TREND_PENALTY, *[WEEKDAY_PENALTY] * 7]
    coefficients = _fit_ridge(
        history, features, penalties, log1p("count"), weight=F.pow(2.0, scaled_time)
    )
    forecast = expm1(
        sum(
            coefficient * feature
            for coefficient, feature in zip(coefficients, features)
        )
    )
    horizon_df = series.filter(col("date") >= first_day)
    return horizon_df.select(
        "date",
        col("count").alias("actual"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def _fit_ridge(
    df: DataFrame,
    features: list[Column],
    penalties: list[float],
    label: Column,
    weight: Column,
) -> list:
    """Fit a weighted ridge regression using the normal equations. Empty input yields all-zero coefficients."""
    values = df.select(array(*features, label).alias("x"), weight.alias("weight"))
    num_features = len(features)
    sum_exprs = (
        f"coalesce(sum(weight * x[{i}] * x[{j}]), 0)"
        for i in range(num_features)
        for j in range(num_features + 1)
    )
    sums = np.reshape(
        values.selectExpr(*sum_exprs).first(), (num_features, num_features + 1)
    )
    coefficients, *_ = np.linalg.lstsq(
        sums[:, :-1] + np.diag(penalties), sums[:, -1], rcond=None
    )
    return coefficients.round(COEFFICIENT_DIGITS).tolist()
