"""User segmentation by app usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.defaults import SEED, TODAY
from tallyhouse.plans.models.fitting import k_means, training_set, vector
from tallyhouse.schemas import TODO
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_before

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_RESTARTS = 3


def segment_users(
    spark: SparkSession,
    source: Source,
    *,
    today: date = TODAY,
    segments: int = 5,
    seed: int = SEED
) -> DataFrame:
    """Cluster users by todo count, active days, number of lists used and completion rate.

    Counts are log-transformed and all four features are standardized. Segments are numbered in
    ascending order of their centroid's todo count.
    """
    users = materialize(
        _compute_usage_features(read_before(spark, source, TODO, today))
    )
    features = {name: log1p(name) for name in ("todos", "active_days", "lists")}
    features["finished_share"] = col("finished_share")
    moments = users.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features.values())
    ).first()
    scaled_features = {
        name: (features[name] - mean) / stddev
        for name, (mean, stddev) in zip(features, moments)
        if stddev
    }
    if not scaled_features:
        return users.withColumn("segment", lit(0))

    # Most feature vectors are shared by many users, so deduplicate them and weight each by its user count.
    weighted_points = materialize(users.groupBy(*features).count()).select(
        "*", vector(scaled_features)
    )
    with training_set(weighted_points, *features) as training_df:
        estimators = [
            k_means(segments, seed + restart, weightCol="count", maxIter=40, tol=0.01)
            for restart in range(NUM_RESTARTS)
        ]
        models = run_concurrently(
            spark, lambda estimator: estimator.fit(training_df), estimators
        )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = best_model.transform(users.select("*", vector(scaled_features)))
    return clustered.select(
        *users.columns, get(segment_ids, "prediction").alias("segment")
    )


def _compute_usage_features(todos: DataFrame) -> DataFrame:
    return todos.groupBy(col("creator_id").alias("user_id")).agg(
        count("*").alias("todos"),
        count_distinct(col("created_at").cast("date")).alias("active_days"),
        count_distinct("list_id").alias("lists"),
        (count_if("is_finished") / count("*")).alias("finished_share"),
    )
