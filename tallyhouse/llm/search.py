"""Exact top-k search by inner product, over one KD-tree per shard of the vectors.

A tree halves its vectors at the median of their widest dimension, and each node has the tightest box
around its own. The best corner of a box bounds what a query can score in it. Every query opens its
most promising node next, and stops when that cannot reach its k-th best score. It searches one shard
first, and carries the k-th score from there to all the others.

Vectors are integers, so scores and ties don't depend on the order of additions. Boxes prune well in
a few dimensions; with dozens of independent ones most leaves are scanned, as matrix products.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import to_padded_matrix, get_value_lengths
from tallyhouse.llm.columns import is_finite_vector
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_result

MAX_SCORE = 2**63 - 1
SENTINEL_SCORE = -(2**63)

_NODE_ARRAY_COLUMNS = ("children", "high", "low", "ids", "points")
_NODE_SCHEMA = "shard bigint, node bigint, " + ", ".join(
    f"{name} array<bigint>" for name in _NODE_ARRAY_COLUMNS
)
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def to_fixed_point(vector: Column | str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector has a null or non-finite one."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda value: floor(scale * value.cast("double"))),
    )


@dataclass(frozen=True)
class Forest:
    """An index of vectors: a table with one row per node of each shard's tree."""

    nodes: DataFrame
    shards: int

    @staticmethod
    def build(
        vectors: DataFrame, *, shard_rows: int = 16_384, leaf_rows: int = 256
    ) -> "Forest":
        """Index each row's integer ``vector`` under its ``vec_id``. Rows with a null in either take no part."""
        vectors = _filter_valid_vectors(vectors, "vec_id")
        shards = ceil(vectors.count() / shard_rows) or 1

        def grow(rows: pa.Table) -> pa.Table:
            return _build_tree(rows, leaf_rows)

        by_shard = vectors.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(shards))
        ).groupBy("shard")
        return Forest(materialize(by_shard.applyInArrow(grow, _NODE_SCHEMA)), shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = True,
        block_rows: int = 8192,
    ) -> DataFrame:
        """The ``k`` highest scores of each query's ``vector``: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

        Ties go to the smaller ``vec_id``, and a query with fewer candidates gets them all. A shorter
        vector counts as filled up with zeros, and a score beyond 64 bits as the nearest that fits.
        Queries with a null take no part. A row indexed twice can be found twice; queries that share
        an id count as the greatest of them.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        home = pmod(xxhash64("query_id"), lit(self.shards))

        def best(hits: DataFrame) -> DataFrame:
            return hits.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            ).filter(col("rank") <= k)

        def in_two_waves() -> DataFrame:
            asked = materialize(
                _filter_valid_vectors(queries, "query_id")
                .groupBy("query_id")
                .agg(F.max("vector").alias("vector"))
            )
            blocks = ceil(asked.count() / block_rows) or 1
            at_home = asked.withColumns({"shard": home, "floor": lit(SENTINEL_SCORE)})
            near = materialize(
                best(self._visit(at_home, ceil(blocks / self.shards), k, skip_own_id))
            )
            elsewhere = (
                asked.join(near.filter(col("rank") == k), "query_id", "left")
                .select(
                    "query_id",
                    "vector",
                    coalesce("score", lit(SENTINEL_SCORE)).alias("floor"),
                )
                .withColumn("shard", explode(_index_sequence(self.shards)))
                .filter(col("shard") != home)
            )
            return best(
                self._visit(elsewhere, blocks, k, skip_own_id).union(near.drop("rank"))
            )

        return materialize_result(queries.sparkSession, in_two_waves)

    def _visit(
        self, visits: DataFrame, blocks: int, k: int, skip_own_id: bool
    ) -> DataFrame:
        """Each query's best hits in a ``shard`` that reach its ``floor``. A task holds one tree and one block."""

        def traverse(nodes: pa.Table, queries: pa.Table) -> pa.Table:
            if not (len(nodes) and len(queries)):
                return pa.table(
                    dict.fromkeys(
                        ("query_id", "vec_id", "score"), np.zeros(0, np.int64)
                    )
                )
            return _search_best_first(nodes.sort_by("node"), queries, k, skip_own_id)

        tasks = shuffle_partitions(visits.sparkSession)
        tile = ("shard", "block")
        nodes = self.nodes.withColumn("block", explode(_index_sequence(blocks)))
        visits = visits.withColumn(
            "block", pmod(xxhash64("query_id", "shard"), lit(blocks))
        )
        nodes, visits = (
            rows.repartition(tasks, *tile).groupBy(*tile) for rows in (nodes, visits)
        )
        return nodes.cogroup(visits).applyInArrow(traverse, _HIT_SCHEMA)


def _index_sequence(count: int) -> Column:
    return sequence(lit(0), lit(count - 1).cast("bigint"))


def _filter_valid_vectors(rows: DataFrame, key: str) -> DataFrame:
    typed = rows.select(col(key).cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.filter(
        col(key).isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _build_tree(rows: pa.Table, leaf_rows: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    points = to_padded_matrix(rows["vector"])
    members, nodes = [np.argsort(ids)], []
    while len(nodes) < len(members):
        own = members[len(nodes)]
        high = points[own].max(axis=0)
        low = points[own].min(axis=0)
        if len(own) <= leaf_rows:
            nodes.append(([], high, low, ids[own], points[own].ravel()))
        else:
            nodes.append(([len(members), len(members) + 1], high, low, [], []))
            widest = np.argmax(high.astype(float) - low)
            members += np.array_split(
                own[np.argsort(points[own, widest], kind="stable")], 2
            )
    arrays = {
        name: pa.array(column, pa.list_(pa.int64()))
        for name, column in zip(_NODE_ARRAY_COLUMNS, zip(*nodes))
    }
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(nodes)),
            "node": np.arange(len(nodes)),
            **arrays,
        }
    )


def _search_best_first(
    nodes: pa.Table, queries: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Each query has its own frontier. They step together, so that those opening one node share a product."""
    children, high, low, ids, points = (
        [cell.values.to_numpy() for cell in nodes[name]] for name in _NODE_ARRAY_COLUMNS
    )
    width = int(get_value_lengths(nodes["high"])[0])
    query_ids = queries["query_id"].to_numpy()
    vectors = to_padded_matrix(queries["vector"], width)[:, :width]
    boxes = np.hstack([high, low])
    largest = (
        np.abs(boxes[0], dtype=float).max()
        * np.abs(vectors, dtype=float).sum(axis=1).max()
    )
    # Doubles are exact below 2**53 and fast; beyond that only Python's integers are exact.
    number = float if largest < 2**52 else object
    by_sign = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])

    def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.clip(
            left.astype(number) @ right.astype(number).T, -MAX_SCORE, MAX_SCORE
        ).astype(np.int64)

    best = _TopKHits(queries["floor"].to_numpy(), k)
    frontier = np.full((len(queries), len(nodes)), SENTINEL_SCORE)
    frontier[:, :1] = products(by_sign, boxes[:1])
    while (searching := np.flatnonzero(frontier.max(axis=1) >= best.needed)).size:
        opened = frontier[searching].argmax(axis=1)
        frontier[searching, opened] = SENTINEL_SCORE
        for node in np.unique(opened):
            who = searching[opened == node]
            if len(children[node]):
                frontier[who[:, None], children[node]] = products(
                    by_sign[who], boxes[children[node]]
                )
                continue
            scores = products(vectors[who], points[node].reshape(-1, width))
            if skip_own_id:
                scores[query_ids[who, None] == ids[node]] = SENTINEL_SCORE
            best.offer(who, ids[node], scores)
    hits = {
        "query_id": np.repeat(query_ids, k),
        "vec_id": best.ids.ravel(),
        "score": best.scores.ravel(),
    }
    return pa.table(hits).filter(hits["score"] > SENTINEL_SCORE)


class _TopKHits:
    """The best hits of each query so far, and the score ``needed`` to be among them."""

    def __init__(self, floors: np.ndarray, k: int):
        self.needed = np.maximum(floors, -MAX_SCORE)
        self.scores = np.full((len(floors), k), SENTINEL_SCORE)
        self.ids = np.zeros_like(self.scores)

    def offer(self, who: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        suffices = scores >= self.needed[who, None]
        rows = suffices.any(axis=1)
        columns = suffices.any(axis=0)
        if not rows.any():
            return
        who = who[rows]
        scores = np.hstack(
            [
                self.scores[who],
                np.where(suffices, scores, SENTINEL_SCORE)[rows][:, columns],
            ]
        )
        ids = np.hstack([self.ids[who], np.tile(ids[columns], (len(who), 1))])
        order = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[who], self.ids[who] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(ids, order, 1)
        self.needed[who] = np.maximum(self.needed[who], self.scores[who, -1])
