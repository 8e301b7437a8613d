import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.batches import to_padded_matrix
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.reports import near_duplicate_embeddings
from tests.comparing import to_sorted_rows
from tests.llm.corpus import create_df, reference_connected_components

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows: list[tuple]) -> list[tuple]:
    def is_valid(vector, label) -> bool:
        return (
            label is not None
            and any(vector or [])
            and all(x is not None and math.isfinite(x) for x in vector)
        )

    valid_rows = [
        (vec_id, vector, (label, len(vector)))
        for vec_id, vector, label in rows
        if is_valid(vector, label)
    ]
    edges = [
        (a, b)
        for (a, vec_a, group_a), (b, vec_b, group_b) in combinations(valid_rows, 2)
        if group_a == group_b
        and math.sumprod(vec_a, vec_b) / (math.hypot(*vec_a) * math.hypot(*vec_b))
        >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_connected_components((row[0] for row in rows), edges)
    return sorted(
        (vec_id, degrees[vec_id], component, vec_id == component)
        for vec_id, component in components.items()
    )


def test_edges_and_components_match_brute_force_across_tiles(spark, as_if_large):
    rng = np.random.default_rng(3)
    # This noise level puts within-cluster cosine similarities on both sides of the threshold.
    clustered = np.repeat(rng.normal(size=(6, 24)), 60, axis=0) + 0.16 * rng.normal(
        size=(360, 24)
    )
    vectors = np.vstack(
        [
            clustered,
            rng.normal(size=(100, 24)),
            [clustered[0]] * 50,
            [1e30 * clustered[0]],
        ]
    )
    labelled = [
        (vector, int(rng.random() < 0.2))
        for vector in rng.permutation(vectors).astype(np.float32).tolist()
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    labelled += 2 * [*((vector, 0) for vector in edge_cases), ([1.0, 0.0], None)]
    rows = [(i - 5, *row) for i, row in enumerate(labelled)]
    df = create_df(
        spark,
        [*rows, rows[0], (None, *labelled[0])],
        EMBEDDINGS_SCHEMA,
        extra=["row", "node", "kept"],
    )
    assert to_sorted_rows(
        find_near_duplicate_vectors(df, block_rows=150)
    ) == brute_force(rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_embeddings(
        spark, {"embeddings": create_df(spark, [], EMBEDDINGS_SCHEMA)}
    ).isEmpty()


def test_quantisation_error_bound_holds_for_heavy_tailed_vectors():
    vectors = np.random.default_rng(1).standard_cauchy((300, 16))
    (batch,) = embedding_dedup._quantise_batches(
        [pa.record_batch({"embedding": vectors.tolist()})]
    )
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    approx = to_padded_matrix(batch["codes"]) * batch["scale"].to_numpy()[:, None]
    error = batch["error"].to_numpy()
    assert (
        abs(normalised @ normalised.T - approx @ approx.T)
        <= error[:, None] + error + error[:, None] * error
    ).all()
