"""Connected components and PageRank over a table of edges.

Each iteration is materialized to shared scratch storage, which truncates lineage and limits the
recomputation after an executor failure to part of one iteration.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyhouse.operators.skew import (
    find_hot_keys,
    lookup,
    lookup_all,
    replicate_hot_keys,
    with_salt,
)
from tallyhouse.session import get_task_count
from tallyhouse.sources.scratch import materialize, materialize_result

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a ``source``-``target`` edge with the smallest node in its ``component``.

    Uses randomised contraction: nodes get random priorities, each merges into the lowest-priority node
    it is known to reach, and the edges between merged nodes form the next, smaller graph. Each round removes
    a constant fraction of the nodes, so even a long chain takes a logarithmic number of rounds (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """

    def label_components() -> DataFrame:
        leaders = _contract_graph(edges)
        component_ids = materialize(
            leaders.groupBy("leader").agg(F.min("node").alias("component"))
        )
        return lookup(leaders, component_ids, ["leader"], "inner").select(
            "node", "component"
        )

    return materialize_result(edges.sparkSession, label_components)


def find_local_roots(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Find the smallest node connected to each of 0 to ``node_count - 1`` within a task, given a 2 x n edge array."""
    roots = np.arange(node_count)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges with ``source``, ``target`` and ``weight``.

    Runs a fixed number of iterations. Scores sum to 1, so mass not propagated along an edge is spread evenly.
    A score is thus a shared base plus the node's incoming contributions, so iterations can skip isolated nodes.
    """
    return materialize_result(
        edges.sparkSession,
        lambda: _iterate_page_rank(nodes, edges, damping, iterations),
    )


def _iterate_page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    node_count = max(nodes.count(), 1)
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    transitions = lookup(edges, out_weights, ["source"], "inner").select(
        "source", "target", (damping * col("weight") / col("total")).alias("share")
    )
    is_hot = find_hot_keys(edges, ["source"])
    is_hot = lit(False) if is_hot is None else is_hot
    num_partitions = get_task_count(edges.sparkSession, edges.count())
    # Partition by the join keys once, so that iterations shuffle only the scores and never the edges.
    transitions = (
        with_salt(transitions, is_hot)
        .repartition(num_partitions, "source", "_salt")
        .persist()
    )
    try:
        base_score, contributions = 1 / node_count, out_weights.select(
            "source", lit(0.0).alias("received")
        ).limit(0)
        for _ in range(iterations):
            score = base_score + coalesce("received", lit(0.0))
            observation = Observation()
            contributions = materialize(
                transitions.join(
                    replicate_hot_keys(contributions, is_hot),
                    ["source", "_salt"],
                    "left",
                )
                .groupBy("target")
                .agg(F.sum(score * col("share")))
                .toDF("source", "received")
                .observe(observation, F.sum("received").alias("total"))
            )
            base_score = (1 - (observation.get.get("total") or 0)) / node_count
    finally:
        transitions.unpersist()
    scored_df = nodes.join(contributions.toDF("node", "received"), "node", "left")
    return scored_df.select(
        "node", (base_score + coalesce("received", lit(0.0))).alias("score")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = (
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _contract_graph(edges: DataFrame, iteration: int = 0) -> DataFrame:
    """Contract the graph recursively and return each ``node`` with the final ``leader`` of its component."""
    edges = materialize(_deduplicate_edges(edges))
    num_partitions = ceil(edges.count() / EDGES_PER_TASK) or 1
    leaders = materialize(
        _assign_leaders(edges.coalesce(num_partitions), seed=iteration)
    )
    if num_partitions == 1:
        return leaders
    lookups = [
        (leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
        for endpoint in edges.columns
    ]
    contracted_edges = (
        lookup_all(edges, lookups, "inner")
        .select("source_leader", "target_leader")
        .toDF("source", "target")
    )

    def resolve_leaders() -> DataFrame:
        final_leaders = _contract_graph(contracted_edges, iteration + 1).toDF(
            "leader", "last"
        )
        return lookup(leaders, final_leaders, ["leader"]).select(
            "node", coalesce("last", "leader").alias("leader")
        )

    return materialize_result(edges.sparkSession, resolve_leaders)


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the lowest-priority node it is connected to within any single task."""

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            source, target, *priorities = (
                column.to_numpy() for column in chunk.columns
            )
            unique_priorities, first_indices, endpoints = np.unique(
                np.concatenate(priorities), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([source, target])[first_indices]
            roots = find_local_roots(len(nodes), endpoints.reshape(2, -1))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes[roots],
                    "priority": unique_priorities[roots],
                }
            )

    # For a fixed seed, xxhash64 is collision-free on bigints, so priorities never tie.
    prioritised_edges = edges.select(
        "source",
        "target",
        *(xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")),
    )
    candidates = prioritised_edges.mapInArrow(
        find_local_leaders, "node bigint, leader bigint, priority bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "priority").alias("leader"))


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= EDGES_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
