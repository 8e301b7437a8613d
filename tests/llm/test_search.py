import math

import numpy as np
import pyarrow as pa

from tallyhouse.llm import search
from tallyhouse.llm.reports import nearest_embeddings
from tallyhouse.llm.search import MAX_SCORE, SENTINEL_SCORE, Forest
from tests.building import read_rows
from tests.comparing import to_sorted_rows
from tests.llm.corpus import create_df

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
VECTORS = "vec_id bigint, vector array<bigint>"
QUERIES = "query_id bigint, vector array<bigint>"


def brute_force(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        return max(-MAX_SCORE, min(MAX_SCORE, sum(a * b for a, b in zip(left, right))))

    hits = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def test_nearest_embeddings_match_brute_force(spark, small):
    rows = [tuple(row.values()) for row in read_rows(small, "embeddings")]
    vectors = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector, _ in rows
    ]
    invalid_rows = [
        (-50, None, 0),
        (-100, [None, 9.0], 0),
        (-150, [math.nan], 0),
        (-1, [math.inf], 0),
        (None, [9.0], 0),
    ]
    result_df = nearest_embeddings(
        spark, {"embeddings": create_df(spark, rows + invalid_rows, EMBEDDINGS_SCHEMA)}
    )
    assert to_sorted_rows(result_df) == brute_force(
        vectors, [row for row in vectors if row[0] % 50 == 0], 5
    )


def test_handles_ties_duplicates_and_edge_case_vectors_across_shards(spark, dice):
    vectors = [
        (vec_id, dice.choice([[2, 2, 2], dice.choices(range(-3, 4), k=3)]))
        for vec_id in range(600)
    ]
    vectors += [
        (600, []),
        (601, [0, 0, 0]),
        (602, [9]),
        (603, [1, 1, 1, 50]),
        (604, [2**40 + 1, -(2**62)]),
        vectors[1],
    ]
    queries = vectors[::11][:50] + vectors[600:605]
    forest = Forest.build(
        create_df(spark, vectors, VECTORS, extra=["shard"]), shard_rows=100, leaf_rows=8
    )
    result_df = forest.search(
        create_df(spark, queries + queries[:2], QUERIES, extra=["score", "floor"]),
        4,
        block_rows=20,
    )
    assert forest.shards == 7 and to_sorted_rows(result_df) == brute_force(
        vectors, queries, 4
    )


def test_handles_fewer_than_k_candidates(spark):
    queries_df = create_df(spark, [(1, [1])], QUERIES)
    assert to_sorted_rows(
        Forest.build(create_df(spark, [(1, [5]), (2, [-3])], VECTORS)).search(
            queries_df, 5
        )
    ) == [(1, 1, 2, -3)]
    assert Forest.build(create_df(spark, [], VECTORS)).search(queries_df, 5).isEmpty()


def test_bounding_boxes_and_score_floor_prune_most_leaves(monkeypatch):
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 2)).tolist()
    tree = search._build_tree(
        pa.table({"shard": [0] * 4096, "vec_id": range(4096), "vector": points}),
        leaf_rows=16,
    )
    scanned_leaves = []
    original_offer = search._TopKHits.offer
    monkeypatch.setattr(
        search._TopKHits,
        "offer",
        lambda *args: (scanned_leaves.append(args), original_offer(*args)),
    )

    def count_hits(floor: int) -> int:
        query = pa.table({"query_id": [-1], "vector": [[3, -2]], "floor": [floor]})
        return len(search._search_best_first(tree, query, k=5, skip_own_id=True))

    assert count_hits(floor=5001) == 0 and not scanned_leaves
    assert count_hits(floor=SENTINEL_SCORE) == 5 and len(scanned_leaves) <= 4
