"""Predict whether new todos will be finished within a week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    lower,
    posexplode,
    trim,
    xxhash64,
)

from tallyhouse.defaults import TODAY
from tallyhouse.functions.dates import (
    is_before_day,
    subtract_days,
    is_in_date_range,
    make_seconds_interval,
)
from tallyhouse.operators.skew import lookup_all
from tallyhouse.plans.models.fitting import fit_probability
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_table

WEEK_DAYS = 7
TRAINING_DAYS = 60
TARGET_ENCODED_COLUMNS = ("creator_id", "list_id", "task")

# Smoothing strength: each target encoding is shrunk toward the global rate by this many pseudo-observations.
PRIOR_TODOS = 10


def predict_todo_completion(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = subtract_days(TODAY, 37),
    last_day: date = subtract_days(TODAY, WEEK_DAYS + 1),
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Predict the one-week completion probability of each todo created from ``first_day`` to ``last_day``.

    The features are target encodings of the creator, list and task name, computed only from todos whose
    one-week label window closed by ``first_day``. The model is trained on the last ``training_days`` days
    of those todos, with encodings from all older ones to prevent target leakage. If the training window
    is empty, every probability is 0.5, so increase ``training_days`` for sparse data.
    """
    todos = _with_labels(read_table(spark, source, "app_todos"))
    label_cutoff = subtract_days(first_day, WEEK_DAYS)
    history = todos.filter(is_before_day("created_at", label_cutoff))
    is_older = is_before_day("created_at", subtract_days(label_cutoff, training_days))
    counts = materialize(
        history.select(
            is_older.alias("is_older"),
            "finished_in_week",
            posexplode(array(*TARGET_ENCODED_COLUMNS)),
        )
        .groupBy(col("pos").alias("trait"), col("col").alias("value"), "is_older")
        .agg(count_if("finished_in_week").alias("finished"), count("*").alias("todos"))
    )
    finished, total = (
        counts.filter(col("trait") == 0)
        .agg(F.sum("finished"), F.sum("todos"))
        .fillna(0)
        .first()
    )
    global_rate = (finished + 1) / (total + 2)

    training_df = _with_target_encodings(
        history.filter(~is_older), counts.filter("is_older"), global_rate
    )
    features = {
        column: coalesce(f"{column}_record", lit(0))
        for column in TARGET_ENCODED_COLUMNS
    }
    probability = fit_probability(training_df, "finished_in_week", features)
    scoring_df = _with_target_encodings(
        todos.filter(is_in_date_range("created_at", first_day, last_day)),
        counts,
        global_rate,
    )
    return scoring_df.select(
        "todo_id", "finished_in_week", probability.alias("probability")
    )


def _with_labels(todos: DataFrame) -> DataFrame:
    duration = col("finished_at") - col("created_at")
    finished_in_week = col("is_finished") & duration.between(
        make_seconds_interval(0), make_seconds_interval(WEEK_DAYS * 24 * 3600)
    )
    return todos.select(
        col("id").alias("todo_id"),
        "created_at",
        "creator_id",
        "list_id",
        xxhash64(lower(trim("description"))).alias("task"),
        finished_in_week.eqNullSafe(True).alias("finished_in_week"),
    )


def _with_target_encodings(
    todos: DataFrame, counts: DataFrame, global_rate: float
) -> DataFrame:
    """Add each column's target encoding: the smoothed log odds ratio of completion against the global rate."""
    finished = F.sum("finished")
    unfinished = F.sum("todos") - F.sum("finished")
    log_odds_ratio = log1p(finished / (PRIOR_TODOS * global_rate)) - log1p(
        unfinished / (PRIOR_TODOS * (1 - global_rate))
    )
    lookups = []
    for position, column in enumerate(TARGET_ENCODED_COLUMNS):
        by_value = counts.filter(col("trait") == position).groupBy(
            col("value").alias(column)
        )
        lookups.append(
            (by_value.agg(log_odds_ratio.alias(f"{column}_record")), [column])
        )
    return lookup_all(materialize(todos), lookups)
