"""Graph analysis of users who contribute to each other's lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.operators.skew import lookup, lookup_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, read_table


def collaboration_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each user to a group: their connected component in the graph of users linked by shared lists.

    The group id is the lowest user id in the component. A user with no edges forms a group of one.
    """
    components = connected_components(build_contribution_edges(spark, source))
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    return (
        _read_user_ids(spark, source, "node")
        .join(
            lookup(components, component_sizes, ["component"], "inner"), "node", "left"
        )
        .select(
            col("node").alias("user_id"),
            coalesce("component", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def collaborator_rank(
    spark: SparkSession, source: Source, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each user's PageRank, weighted by the todos others add to their lists, and count those ``contributors``."""
    edges = build_contribution_edges(spark, source)
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("contributors")
    )
    scores = page_rank(
        _read_user_ids(spark, source, "node"), edges, damping, iterations
    )
    return (
        scores.join(in_degrees, "node", "left")
        .fillna(0, "contributors")
        .withColumnRenamed("node", "user_id")
    )


def build_contribution_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Build edges whose ``weight`` counts the todos that user ``source`` created on lists of another user, ``target``."""
    todo_counts = (
        read_table(spark, source, "app_todos")
        .groupBy(col("creator_id").alias("source"), "list_id")
        .agg(count("*").alias("weight"))
    )
    owners = (
        read_table(spark, source, "app_lists")
        .select("id", "creator_id")
        .toDF("list_id", "target")
    )
    edges = (
        lookup(materialize(todo_counts), owners, ["list_id"], "inner")
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    user_lookups = [
        (_read_user_ids(spark, source, endpoint), [endpoint])
        for endpoint in ("source", "target")
    ]
    return materialize(lookup_all(materialize(edges), user_lookups, "left_semi"))


def _read_user_ids(spark: SparkSession, source: Source, alias: str) -> DataFrame:
    return read_table(spark, source, "app_users").select(col("id").alias(alias))
