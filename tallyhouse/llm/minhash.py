"""Near-duplicate document detection using an inverted-index join on MinHash signatures.

Each distinct text is indexed under every (coordinate, value) pair of its signature. Two texts are a
candidate pair if they share at least ``SimilarityConfig.min_collisions`` posting lists, and are linked
if their full shingle sets meet the Jaccard threshold. Four optimisations limit the pairs compared:

* Prefix filtering. With a text's posting lists sorted by length, any match must be in one of the
  first few, so only those are joined. Most texts share none of these lists and are pruned right away.
* Skipping long lists. The remaining lists, typically boilerplate, are never scanned: a pair's
  collisions on them are counted from the two signatures.
* Skipping connected pairs. A first pass compares each text only with the most central text in its
  lists, which connects a cluster of near duplicates in linear time. A second pass joins the lists,
  skipping pairs that are already connected. Lists are never truncated; long ones are split into tiles.
* Merging lists. A cluster fills dozens of lists with nearly the same texts. These are merged, so
  that a pair below the threshold is compared once rather than once per list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    greatest,
    lit,
    max_by,
    md5,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    to_list_array,
    find_group_offsets,
    map_groups,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    get_value_lengths,
)
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.tiles import (
    TILE_KEYS,
    TILE_SORT_KEYS,
    TILE_SCHEMA,
    get_comparison_ranges,
    tiled,
)
from tallyhouse.llm.words import CHUNK_BYTES, Words, splitmix64, compute_window_hashes
from tallyhouse.operators.graphs import connected_components, find_local_roots
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize, materialize_result

# A posting is packed into one bigint: the low byte holds the coordinate and the upper bytes hold the value.
COORDINATE_MASK = 0xFF

SHINGLES_PER_BLOCK = 500_000
TEXTS_PER_BLOCK = 500
PAIRS_PER_CHUNK = 4096
SHINGLES_PER_CHUNK = 2048
BITMAP_BYTES_PER_CHUNK = 2**18

POPCOUNT_TABLE = (
    np.unpackbits(np.arange(2**16, dtype=np.uint16).view(np.uint8))
    .reshape(-1, 16)
    .sum(axis=1, dtype=np.uint8)
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection."""

    percent: int = 75
    """Minimum Jaccard similarity between two shingle sets, as a percentage."""
    shingle_words: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-6
    """Maximum false-negative probability for a pair exactly at the threshold; far lower for more similar pairs."""

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.coordinates <= COORDINATE_MASK + 1
        ):
            raise ValueError(
                "needs 1 to 100 percent, shingles of at least one word, and 1 to 256 coordinates"
            )
        if not 0 < self.min_collisions <= self.coordinates:
            raise ValueError(
                f"{self.coordinates} coordinates cannot keep misses to {self.miss_chance}"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies ``miss_chance``, given binomially distributed collisions."""
        n, p = self.coordinates, self.percent / 100
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (smallest id in its component),
    ``kept`` (whether it has that id) and the text ``digest``.

    Word matching ignores ASCII case. A text shorter than one shingle yields a single shingle; a text
    that is null or has no words yields none and is never linked. Rows with a null ``doc_id`` are
    dropped, and duplicate ids are resolved to the text with the greatest ``digest``.
    """
    return materialize_result(
        docs.sparkSession, lambda: _build_duplicate_groups(docs, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row for the smallest ``doc_id`` in each near-duplicate group, plus all rows with a null id."""
    kept_keys = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .select("doc_id", "digest")
    )
    rows = docs.select("doc_id", _text_digest(), struct("*").alias("row")).join(
        kept_keys, kept_keys.columns, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*kept_keys.columns).orderBy(
            xxhash64(col("row").cast("string"))
        )
    )
    return (
        rows.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _text_digest() -> Column:
    return unhex(md5(null_to_empty("text"))).alias("digest")


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = docs.select(col("doc_id").cast("bigint"), _text_digest(), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = materialize(_compute_signatures(docs, similarity))
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    )
    distinct_docs = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *signature_aggs)
    )
    prefixes = materialize(
        _build_prefixes(distinct_docs, similarity).join(
            distinct_docs.drop("signature"), "node"
        )
    )
    texts = docs.withColumnRenamed("doc_id", "node").join(
        prefixes, ["node", "digest"], "left_semi"
    )
    texts = materialize(texts.dropDuplicates(["node", "digest"]).drop("digest"))

    star_links = materialize(
        _find_verified_links(_build_star_groups(prefixes), prefixes, texts, similarity)
    )
    unresolved = _find_unresolved_postings(prefixes, connected_components(star_links))
    remaining_links = _find_verified_links(unresolved, prefixes, texts, similarity)
    components = connected_components(star_links.union(remaining_links))

    digest_lookup = materialize(
        distinct_docs.select("digest", "node").join(components, "node", "left")
    )
    component_id = coalesce("component", "node", "doc_id")
    return lookup(
        signatures.select("doc_id", "n_shingles", "digest"), digest_lookup, ["digest"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "digest",
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's MinHash ``signature`` as postings, and a ``sketch`` with one byte per value."""
    coordinates = np.arange(similarity.coordinates)
    multipliers = (
        splitmix64(coordinates.astype(np.uint64) + 1).astype(np.uint32)[:, None] | 1
    )

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                get_value_lengths(batch["text"]), CHUNK_BYTES
            ):
                shingle_sets = _build_shingle_sets(
                    batch["text"][chunk], similarity.shingle_words
                )
                minhashes = np.concatenate(
                    [
                        _select_minhash_shingles(shingles, multipliers)
                        for shingles in shingle_sets
                    ]
                ).view(np.int64)
                postings = (minhashes & ~COORDINATE_MASK) | np.tile(
                    coordinates, len(shingle_sets)
                )
                sizes = np.full(len(shingle_sets), len(coordinates))
                yield (
                    batch[chunk]
                    .drop_columns("text")
                    .append_column(
                        "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                    )
                    .append_column("signature", to_list_array(postings, sizes))
                    .append_column(
                        "sketch", to_list_array((minhashes >> 8).astype(np.int8), sizes)
                    )
                )

    schema = "doc_id bigint, digest binary, n_shingles bigint, signature array<bigint>, sketch array<tinyint>"
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("digest"))
    )
    return (
        docs.mapInArrow(minhash_batches, schema)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes."""
    words = Words.of(texts, lower_ascii=True)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = compute_window_hashes(
        words.hashes(),
        concat_ranges(words.first[:-1], counts),
        np.repeat(widths, counts),
    )
    sorted_hashes = map(np.sort, np.split(hashes, sizes_to_offsets(counts)[1:-1]))
    return [
        np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        for shingles in sorted_hashes
    ]


def _select_minhash_shingles(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the shingle with the minimum hash for each coordinate.

    Indexing the shingle itself rather than its permuted hash keeps unrelated texts out of a posting list.
    """
    if not len(shingles):
        return np.zeros(len(multipliers), np.uint64)
    if len(shingles) > SHINGLES_PER_CHUNK:
        shingles = np.sort(
            np.concatenate(
                [
                    _select_minhash_shingles(half, multipliers)
                    for half in np.array_split(shingles, 2)
                ]
            )
        )
    return shingles[(multipliers * (shingles >> 32).astype(np.uint32)).argmin(axis=1)]


def _build_prefixes(signatures: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each text's ``prefix``: its shared posting lists, excluding the ``min_collisions - 1`` longest.

    Texts with an empty prefix cannot match and are dropped. ``typical`` is a centrality score: the
    total length of the prefix lists, with a hash as the tie-breaker.
    """
    postings = signatures.select("node", explode("signature").alias("posting"))
    shared_postings = materialize(
        postings.groupBy("posting").count().filter("count > 1")
    )
    sorted_lists = sort_array(collect_list(struct("count", "posting")))
    prefix_length = size("lists") - similarity.min_collisions + 1
    lists_by_node = (
        lookup(postings, shared_postings, ["posting"], "inner")
        .groupBy("node")
        .agg(sorted_lists.alias("lists"))
    )
    prefix = F.slice("lists", 1, prefix_length)
    centrality = aggregate(
        prefix["count"], F.hash("node") / 2**32, lambda acc, count: acc + count
    )
    return lists_by_node.filter(prefix_length > 0).select(
        "node", prefix.posting.alias("prefix"), centrality.alias("typical")
    )


def _block_weight() -> Column:
    return greatest("n_shingles", lit(SHINGLES_PER_BLOCK // TEXTS_PER_BLOCK)).alias(
        "weight"
    )


def _build_star_groups(prefixes: DataFrame) -> DataFrame:
    """Build star-shaped groups that compare each text only with the most central text in its prefix lists."""
    postings = prefixes.select(
        "node", _block_weight(), "typical", explode("prefix").alias("posting")
    )
    centres = postings.groupBy("posting").agg(
        max_by("node", "typical").alias("centre"), F.max("typical").alias("best")
    )
    leaves = materialize(
        lookup(postings, materialize(centres), ["posting"], "inner")
        .groupBy("node", "weight")
        .agg(max_by("centre", "best").alias("group"))
        .filter("node != `group`")
    )
    hubs = leaves.groupBy("group").agg(
        col("group").alias("node"), lit(1).alias("weight")
    )
    member_columns = {
        "probe": expr("node = `group`"),
        "component": col("node"),
        "is_list": lit(False),
    }
    return leaves.unionByName(hubs).withColumns(member_columns)


def _find_unresolved_postings(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of posting lists that still span multiple components, merged into groups.

    Only texts outside a group's largest component are marked as ``probe`` rows.
    """
    nodes = prefixes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    nodes = materialize(
        nodes.select("node", "component", _block_weight(), "typical", "prefix")
    )
    postings = nodes.withColumn("posting", explode("prefix")).drop("prefix")
    list_stats = postings.groupBy("posting").agg(
        max_by("component", "typical").alias("centre"),
        F.count("*").alias("length"),
        (F.min("component") < F.max("component")).alias("unsettled"),
    )
    members = materialize(
        _merge_posting_lists(
            lookup(
                postings,
                materialize(list_stats.filter("unsettled")),
                ["posting"],
                "inner",
            )
        )
    )
    component_sizes = members.groupBy("group", "component").count()
    largest_components = materialize(
        component_sizes.groupBy("group").agg(
            max_by("component", "count").alias("largest")
        )
    )
    is_probe = expr("component != largest").alias("probe")
    return materialize(
        lookup(members, largest_components, ["group"], "inner").select(
            *members.columns, is_probe
        )
    )


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same ``centre`` into one ``group``, unless that would increase the pair count.

    A list's centre is the component of its most central text.
    """
    texts = materialize(
        postings.groupBy("centre", "node", "component", "weight").agg(
            collect_list("posting").alias("lists"), F.sum("length").alias("meetings")
        )
    )
    should_merge = F.count("*") <= avg("meetings")
    merged_group_ids = texts.groupBy("centre").agg(
        when(should_merge, F.min(array_min("lists"))).alias("pool")
    )
    is_unmerged = col("pool").isNull()
    group = explode(when(is_unmerged, col("lists")).otherwise(array("pool")))
    members = lookup(texts, materialize(merged_group_ids), ["centre"], "inner")
    return members.select(
        "node",
        "component",
        "weight",
        is_unmerged.alias("is_list"),
        group.alias("group"),
    )


def _find_verified_links(
    members: DataFrame,
    prefixes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified links between the components of each group. Texts are shuffled once per tile, not per pair."""
    tiles = tiled(members, SHINGLES_PER_BLOCK).join(
        prefixes.select("node", "sketch", "prefix"), "node"
    )
    candidates = map_groups(
        tiles.withColumn("prefix", when(col("is_list"), col("prefix"))),
        TILE_KEYS,
        TILE_SORT_KEYS,
        partial(_find_candidate_rows, similarity=similarity),
        f"{TILE_SCHEMA}, component bigint, partners array<bigint>",
    )
    verify = partial(_verify_candidates, similarity=similarity)
    return map_groups(
        candidates.join(texts, "node"),
        TILE_KEYS,
        TILE_SORT_KEYS,
        verify,
        "source bigint, target bigint",
    )


def _find_candidate_rows(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in any candidate pair, listing each pair's right node in the left row's ``partners``."""
    threshold, (starts, counts) = similarity.min_collisions, get_comparison_ranges(rows)
    group, node, component = (
        rows[name].to_numpy() for name in ("group", "node", "component")
    )
    sketch = rows["sketch"].flatten().to_numpy().reshape(len(rows), -1)
    postings = rows["prefix"].flatten().to_numpy()
    prefix = np.zeros(sketch.shape, np.int64)
    prefix[
        np.repeat(np.arange(len(rows)), get_value_lengths(rows["prefix"])),
        postings & COORDINATE_MASK,
    ] = postings
    is_unmerged = rows["is_list"].to_numpy(zero_copy_only=False)
    pair_chunks = []
    for chunk in iter_chunk_slices(counts, PAIRS_PER_CHUNK):
        pairs = np.stack(
            [
                np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk]),
                concat_ranges(starts[chunk], counts[chunk]),
            ]
        )
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        pairs = pairs[
            :,
            (sketch[pairs[0]] == sketch[pairs[1]]).sum(axis=1, dtype=np.int16)
            >= threshold,
        ]
        # A pair can occur in many unmerged lists. Deduplicate by emitting it only from the lowest shared coordinate.
        unmerged_idx = np.flatnonzero(is_unmerged[pairs[0]])
        left_prefix = prefix[pairs[0, unmerged_idx]]
        min_coordinate = (
            (left_prefix == prefix[pairs[1, unmerged_idx]]) & (left_prefix != 0)
        ).argmax(axis=1)
        pair_chunks.append(
            np.delete(
                pairs,
                unmerged_idx[
                    min_coordinate != (group[pairs[0, unmerged_idx]] & COORDINATE_MASK)
                ],
                axis=1,
            )
        )
    left, right = np.hstack(pair_chunks)
    partners = to_list_array(node[right], np.bincount(left, minlength=len(rows)))
    candidate_idx = np.union1d(left, right)
    yield rows.select([*TILE_KEYS, *TILE_SORT_KEYS, "component"]).append_column(
        "partners", partners
    ).take(candidate_idx)


def _verify_candidates(
    rows: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    tile_offsets = find_group_offsets(rows, TILE_KEYS)
    for chunk in iter_chunk_slices(
        np.add.reduceat(get_value_lengths(rows["text"]), tile_offsets[:-1]), CHUNK_BYTES
    ):
        batch = rows[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
        nodes, first_row_idx, node_idx = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        shingle_sets = _build_shingle_sets(
            batch["text"].take(first_row_idx), similarity.shingle_words
        )
        partner_idx = np.searchsorted(nodes, batch["partners"].flatten().to_numpy())
        pairs = np.stack(
            [np.repeat(node_idx, get_value_lengths(batch["partners"])), partner_idx]
        )
        components, component_idx = np.unique(
            batch["component"].to_numpy()[first_row_idx], return_inverse=True
        )
        links = component_idx[
            pairs[:, _meets_jaccard_threshold(shingle_sets, pairs, similarity.percent)]
        ]
        roots = components[find_local_roots(len(components), links)]
        yield pa.record_batch({"source": components, "target": roots}).filter(
            components != roots
        )


def _meets_jaccard_threshold(
    shingle_sets: list[np.ndarray], pairs: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the ``pairs``, a ``(2, n)`` index array, whose exact Jaccard similarity is at least ``percent``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = _build_shingle_bitmaps(shingle_sets)
    overlap = np.zeros(pairs.shape[1], np.int64)
    for chunk in iter_chunk_slices(
        np.full(len(overlap), bitmaps[0].nbytes), BITMAP_BYTES_PER_CHUNK
    ):
        overlap[chunk] = POPCOUNT_TABLE.take(
            bitmaps[pairs[0, chunk]] & bitmaps[pairs[1, chunk]]
        ).sum(axis=1, dtype=np.uint32)
    return 100 * overlap >= percent * (sizes[pairs].sum(axis=0) - overlap)


def _build_shingle_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_idx, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_idx] > 1
    row_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[is_shared]
    bit_idx = (np.cumsum(counts > 1) - 1)[shingle_idx[is_shared]]
    bitmaps = np.zeros((len(shingle_sets), bit_idx.max(initial=0) // 16 + 1), np.uint16)
    np.bitwise_or.at(
        bitmaps, (row_idx, bit_idx // 16), (1 << bit_idx % 16).astype(np.uint16)
    )
    return bitmaps
