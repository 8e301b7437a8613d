"""Substring deduplication: remove passages that occur more than once in a corpus.

Each sliding window of words gets two Rabin-Karp hashes. One is the partition hash that assigns the
window to a shuffle bucket; the other detects duplicates within that bucket. Duplicate windows are then
shuffled by document and merged into maximal intervals. The bucket count scales with the corpus, at about
a million windows per bucket, so a window's false positive probability is at most about 2**-42 at any size.

There are as many windows as words, so one row per window would be several times the size of the corpus.
Windows are instead packed into shuffle blocks (see ``parcels``), at 10 to 16 bytes per window.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    isnull,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    to_list_array,
    iter_chunk_slices,
    concat_ranges,
    get_value_lengths,
)
from tallyhouse.llm.parcels import SHUFFLE_BLOCK_SCHEMA, Buckets, Records
from tallyhouse.llm.words import (
    SECONDARY_HASH_BASE,
    CHUNK_BYTES,
    Words,
    splitmix64,
    compute_window_hashes,
)
from tallyhouse.operators.skew import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_result

WINDOW_WORDS = 35
TEXT_BYTES_PER_BUCKET = 2**22
TEXT_BYTES_PER_MAP_TASK = 2**22

_INTERVAL_SCHEMA = "key bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document, and duplicates are detected on
    the original input. Whitespace in the remaining text is preserved. Adds or overwrites the columns
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (zero-based, half-open word intervals).

    A null text stays null and has zero words, and a text shorter than the window is unchanged. Duplicate
    rows count as separate occurrences. Each row is evaluated on its own text, even if its ``doc_id`` is
    null or shared with a different text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs, text_bytes = _assign_text_keys(docs)
    texts = keyed_docs.select("key", "text")
    intervals = materialize_result(
        docs.sparkSession, lambda: _find_repeated_intervals(texts, text_bytes, window)
    )
    removed = coalesce("removed", array())
    # Force a sort-merge join instead of a broadcast: intervals grow with the corpus and are far larger in memory than on disk.
    joined = keyed_docs.select("key", "row").join(
        intervals.hint("merge"), "key", "left"
    )
    row = col("row").withField("removed", removed)
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col("cut")[name])
    return (
        joined.withColumn("cut", _remove_intervals(col("row.text"), removed))
        .select(row.alias("row"))
        .select("row.*")
    )


def _assign_text_keys(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``row`` with its ``text`` and a join ``key``, plus the total text size in bytes.

    Only identical texts share a key. The key is ``doc_id`` when that identifies a single text, since ids
    compress far better than hashes, and the text hash otherwise.
    """
    rows = docs.select(col("doc_id").cast("bigint"), "text", struct("*").alias("row"))
    text_hash = xxhash64("text")
    observation = Observation()
    id_stats = rows.groupBy("doc_id").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("is_shared"),
        F.sum(octet_length("text")).alias("bytes"),
    )
    ambiguous_ids = materialize(
        id_stats.observe(observation, F.sum("bytes").alias("bytes"))
        .filter("is_shared")
        .drop("bytes")
    )
    key = when(col("is_shared") | isnull("doc_id"), text_hash).otherwise(col("doc_id"))
    return (
        lookup(rows, ambiguous_ids, ["doc_id"]).withColumn("key", key),
        observation.get.get("bytes") or 0,
    )


def _find_repeated_intervals(
    texts: DataFrame, text_bytes: int, window: int
) -> DataFrame:
    buckets = Buckets.at_least(
        max(
            shuffle_partitions(texts.sparkSession),
            ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        )
    )

    def emit_duplicates(windows: Records, bucket: int) -> pa.RecordBatch:
        _, _, keys, starts, is_duplicate = _mark_duplicate_windows(windows)
        keys = keys[is_duplicate == 1]
        starts = starts[is_duplicate == 1]
        return buckets.send(
            (splitmix64(keys.view(np.uint64)), keys, starts), sender=bucket
        )

    def merge_duplicates(duplicates: Records, bucket: int) -> pa.RecordBatch:
        _, keys, starts = duplicates
        return _merge_intervals(keys, starts, window)

    duplicate_blocks = buckets.deliver(
        _build_window_shuffle_blocks(texts, window, buckets),
        emit_duplicates,
        SHUFFLE_BLOCK_SCHEMA,
        combine=_mark_duplicate_windows,
    )
    return buckets.deliver(duplicate_blocks, merge_duplicates, _INTERVAL_SCHEMA)


def _build_window_shuffle_blocks(
    texts: DataFrame, window: int, buckets: Buckets
) -> DataFrame:
    """Extract all windows and pack them into shuffle blocks.

    A window's routing depends on the other texts in its batch. Each partition is therefore sorted first,
    so that a task retried after executor loss routes every window the same way.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_slice in iter_chunk_slices(
                get_value_lengths(batch["text"]), TEXT_BYTES_PER_MAP_TASK
            ):
                docs = batch[task_slice]
                window_chunks = [
                    _extract_windows(docs[chunk], window)
                    for chunk in iter_chunk_slices(
                        get_value_lengths(docs["text"]), CHUNK_BYTES
                    )
                ]
                sender_id = int(
                    splitmix64(docs["key"].to_numpy().view(np.uint64)).sum()
                )
                yield buckets.send(
                    _mark_duplicate_windows(
                        [np.concatenate(column) for column in zip(*window_chunks)]
                    ),
                    sender_id,
                )

    return texts.sortWithinPartitions("key", "text").mapInArrow(
        map_partition, SHUFFLE_BLOCK_SCHEMA
    )


def _extract_windows(docs: pa.RecordBatch, window: int) -> Records:
    """Return each window's partition hash, content hash, document key, start index and duplicate flag (initially 0)."""
    words = Words.of(docs["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    word_hashes = words.hashes()
    starts = concat_ranges(words.first[:-1], window_counts)
    partition_hashes = compute_window_hashes(
        word_hashes, starts, window, SECONDARY_HASH_BASE
    )
    hashes = compute_window_hashes(word_hashes, starts, window)
    return (
        partition_hashes,
        hashes,
        np.repeat(docs["key"].to_numpy(), window_counts),
        concat_ranges(0, window_counts),
        np.zeros(len(starts), np.int64),
    )


def _mark_duplicate_windows(windows: Records) -> Records:
    """Flag the windows whose content hash occurs more than once in the input.

    Only the first occurrence keeps its partition hash. The rest are known duplicates, so they have their
    content hash zeroed, are deduplicated by document key and start, and are salted to spread evenly across
    buckets. This prevents skew even if a passage or a repeated row appears in a third of all documents.
    """
    partition_hashes, hashes, keys, starts, is_duplicate = (
        column.view(np.int64) for column in windows
    )
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(_differs_from_previous(hashes[order]))
    first_indices = np.minimum.reduceat(order, run_starts)
    is_first, is_unique = np.zeros((2, len(order)), bool)
    is_first[first_indices], is_unique[first_indices] = (
        True,
        np.diff(run_starts, append=len(order)) == 1,
    )

    dup_indices = np.flatnonzero(~is_first)
    dup_indices = dup_indices[np.lexsort((starts[dup_indices], keys[dup_indices]))]
    dup_indices = dup_indices[
        _differs_from_previous(keys[dup_indices])
        | _differs_from_previous(starts[dup_indices])
    ]
    salts = splitmix64(keys[dup_indices].view(np.uint64)) + starts[dup_indices].view(
        np.uint64
    )
    partition_hashes, keep_mask = partition_hashes.astype(np.uint64), is_first.copy()
    partition_hashes[dup_indices], keep_mask[dup_indices] = (
        splitmix64(splitmix64(salts) + partition_hashes[dup_indices]),
        True,
    )
    return [
        column[keep_mask]
        for column in (
            partition_hashes,
            hashes * is_first,
            keys,
            starts,
            is_duplicate | ~is_unique,
        )
    ]


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=~values[:1]) != 0


def _merge_intervals(
    keys: np.ndarray, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    is_interval_start = _differs_from_previous(keys) | (
        np.diff(starts, prepend=0) > window
    )
    intervals = pa.StructArray.from_arrays(
        [starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + window],
        ["start", "end"],
    )
    keys, counts = np.unique(keys[is_interval_start], return_counts=True)
    return pa.record_batch({"key": keys, "removed": to_list_array(intervals, counts)})


def _remove_intervals(text: Column, removed: Column) -> Column:
    @arrow_udf("text string, n_words bigint, n_removed bigint")
    def remove_intervals_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, intervals in batches:
            for chunk in iter_chunk_slices(get_value_lengths(texts), CHUNK_BYTES):
                yield _remove_intervals_batch(texts[chunk], intervals[chunk])

    return remove_intervals_udf.asNondeterministic()(text, removed)


def _remove_intervals_batch(texts: pa.Array, intervals: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    output_texts = texts.to_pylist()
    removed_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(get_value_lengths(intervals)):
        cursor = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        # Each word is removed together with its trailing whitespace.
        word_offsets = np.append(
            words.starts[words.first[row] : words.first[row + 1]], text_end
        )
        segments = []
        for interval in intervals[row].as_py():
            start, end = interval.values()
            segments.append(words.data[cursor : word_offsets[start]])
            cursor = word_offsets[end]
            removed_counts[row] += end - start
        if removed_counts[row]:
            output_texts[row] = b"".join(
                [*segments, words.data[cursor:text_end]]
            ).decode()
    columns = [pa.array(output_texts, pa.string()), words.counts, removed_counts]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
