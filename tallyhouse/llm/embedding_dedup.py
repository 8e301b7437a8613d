"""Exact near-duplicate detection for embeddings, with nearly all comparisons done on int8-quantised vectors.

A unit vector u is stored as int8 codes times a scale, with a known quantisation error norm e(u). By
Cauchy-Schwarz, the dot product of two quantised vectors is within e(u) + e(v) + e(u)e(v) of their
cosine similarity. Codes are multiplied tile by tile, and full-precision vectors are fetched only for
pairs that this bound cannot prune. Each tile emits link counts and a spanning forest, not its pairs.

Cost is quadratic in the number of distinct vectors per label, so labels should be cluster ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    md5,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from tallyhouse.llm.batches import (
    to_list_array,
    to_padded_matrix,
    find_group_offsets,
    map_groups,
    iter_chunk_slices,
    get_value_lengths,
)
from tallyhouse.llm.columns import is_finite_vector
from tallyhouse.llm.tiles import (
    TILE_KEYS,
    TILE_SORT_KEYS,
    TILE_SCHEMA,
    get_comparison_ranges,
    tiled,
)
from tallyhouse.operators.graphs import connected_components, find_local_roots
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize, materialize_result

MAX_QUANTISED_VALUE = 127
ROUNDING_TOLERANCE = 1e-9
ROWS_PER_CHUNK = 128
COMPONENTS_PER_CHUNK = 2**19

_QUANTISED_SCHEMA = "codes array<tinyint>, scale double, error double"


def find_near_duplicate_vectors(
    embeddings: DataFrame, *, threshold: float = 0.98, block_rows: int = 4096
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of linked rows), ``component_id`` (smallest
    id in its connected component) and ``kept`` (whether it has that id). A row is never linked if its
    label is null or its vector is null, empty, all zeros, or has a null or non-finite element. Vectors
    of different dimensions are not linked. Rows with a null ``vec_id`` are dropped, and duplicate ids
    are resolved to the row with the greatest ``(label, embedding)``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return materialize_result(
        embeddings.sparkSession,
        lambda: _build_duplicate_groups(embeddings, threshold, block_rows),
    )


def _build_duplicate_groups(
    embeddings: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    is_valid_vector = is_finite_vector("row.embedding") & exists(
        "row.embedding", lambda x: x != 0
    )
    digest = when(
        col("row.label").isNotNull() & is_valid_vector, unhex(md5(to_json("row")))
    )
    rows = materialize(
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(struct("label", "embedding")).alias("row"))
        .withColumn("digest", digest)
    )
    # Collapse exact duplicates so they are compared once, but keep their count for the link totals.
    distinct_vectors = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("row").alias("row"),
        )
        .select("digest", "node", "copies", "row.*")
        .withColumn("width", size("embedding"))
    )
    groups = materialize(
        distinct_vectors.groupBy("label", "width").agg(F.min("node").alias("group"))
    )
    members = lookup(distinct_vectors, groups, ["label", "width"], "inner").select(
        "group", "node", "embedding"
    )
    members = materialize(
        members.mapInArrow(
            _quantise_batches, f"group bigint, node bigint, {_QUANTISED_SCHEMA}"
        )
    )
    tiles = tiled(
        members.withColumns({"probe": lit(True), "weight": lit(1)}), block_rows
    )
    candidates = map_groups(
        tiles,
        TILE_KEYS,
        TILE_SORT_KEYS,
        partial(_find_candidate_rows, threshold=threshold),
        f"{TILE_SCHEMA}, {_QUANTISED_SCHEMA}",
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("node", "copies", "embedding"), "node"
    )
    compute_links = partial(_compute_exact_links, threshold=threshold)
    links = materialize(
        map_groups(
            candidate_vectors,
            TILE_KEYS,
            TILE_SORT_KEYS,
            compute_links,
            "source bigint, target bigint, links bigint",
        )
    )

    link_counts = links.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    digest_lookup = distinct_vectors.select("digest", "node", "copies").join(
        link_counts, "node", "left"
    )
    digest_lookup = materialize(
        digest_lookup.join(connected_components(links), "node", "left")
    )
    component_id = coalesce("component", "node", "vec_id")
    return lookup(rows.drop("row"), digest_lookup, ["digest"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = get_value_lengths(batch["embedding"])
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors, norms = _rescale_with_norms(rows["embedding"])
            unit_vectors = vectors / norms[:, None]
            scale = np.abs(unit_vectors).max(axis=1) / MAX_QUANTISED_VALUE
            codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
            yield (
                rows.drop_columns("embedding")
                .append_column(
                    "codes", to_list_array(codes.ravel(), np.full(len(rows), dim))
                )
                .append_column("scale", pa.array(scale))
                .append_column(
                    "error",
                    pa.array(
                        np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
                    ),
                )
            )


def _rescale_with_norms(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, rescaled by a power of two so that squaring cannot overflow."""
    vectors = to_padded_matrix(embeddings).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


def _iter_tiles(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        rows[start:stop]
        for start, stop in pairwise(find_group_offsets(rows, TILE_KEYS))
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` arrays of row indices for the pairs whose similarity upper bound meets the threshold."""
    codes = to_padded_matrix(tile["codes"])
    scale = tile["scale"].to_numpy()
    error = tile["error"].to_numpy()
    # Cast to float because BLAS has no integer matmul. The chosen dtype represents these dot products exactly.
    codes = codes.astype(
        np.float32 if codes.shape[1] * MAX_QUANTISED_VALUE**2 < 2**24 else np.float64
    )
    starts, counts = get_comparison_ranges(tile)
    for left in iter_chunk_slices(
        np.ones(np.count_nonzero(counts), int), ROWS_PER_CHUNK
    ):
        right = slice(starts[left.start], None)
        upper_bound = (codes[left] @ codes[right].T) * scale[left, None] * scale[right]
        upper_bound += error[left, None] + (1 + error[left, None]) * error[right]
        pairs = np.stack(np.nonzero(upper_bound >= threshold - ROUNDING_TOLERANCE)) + [
            [left.start],
            [right.start],
        ]
        yield pairs[:, pairs[0] < pairs[1]]


def _find_candidate_rows(
    rows: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tile in _iter_tiles(rows):
        is_candidate = np.zeros(len(tile), bool)
        for pairs in _iter_candidate_pairs(tile, threshold):
            is_candidate[pairs] = True
        yield tile.select(
            [*TILE_KEYS, *TILE_SORT_KEYS, "codes", "scale", "error"]
        ).filter(is_candidate)


def _compute_exact_links(
    rows: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidates at full precision and yield each node's component root and link count within its tile."""
    for tile in _iter_tiles(rows):
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors, norms = _rescale_with_norms(tile["embedding"])
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for candidate_pairs in _iter_candidate_pairs(tile, threshold):
            for chunk in iter_chunk_slices(
                np.full(candidate_pairs.shape[1], vectors.shape[1]),
                COMPONENTS_PER_CHUNK,
            ):
                left, right = pairs = candidate_pairs[:, chunk]
                cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / (
                    norms[left] * norms[right]
                )
                pairs = pairs[:, cosines >= threshold]
                np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
                roots = find_local_roots(len(tile), roots[pairs])[roots]
        yield pa.record_batch(
            {"source": nodes, "target": nodes[roots], "links": link_counts}
        )
