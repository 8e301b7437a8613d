"""Skew-tolerant joins for data in which one key accounts for a large share of the rows.

Aggregations handle skew through partial aggregation before the shuffle. A join that must keep every
row cannot, so its hot keys are detected first and salted to spread their rows across all tasks.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 20
MAX_HOT_KEYS = 1000

# The Bloom filter is broadcast, so it is capped at 64 MB. More keys only raise the false positive rate.
BLOOM_BITS_PER_KEY = 32
MAX_BLOOM_BITS = 2**29


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a Spark job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= max(threshold, 0)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys that each exceed half an average shuffle partition, or None if there are none.

    Hot keys are detected from a sample of the key columns. Sampling affects only partitioning, never the result.
    """
    return _build_hot_key_predicates(rows, [keys])[0]


def lookup(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join of ``rows`` to ``parents``; ``how`` is left, inner, left_semi or left_anti."""
    return lookup_all(rows, [(parents, keys)], how)


def lookup_all(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Apply several lookups on columns of ``rows``, choosing each join strategy from the sizes of its two sides."""
    joined = rows
    get_hot_key_predicates = cache(
        lambda: _build_hot_key_predicates(rows, [keys for _, keys in lookups])
    )
    for index, (parents, keys) in enumerate(lookups):
        keys = list(keys)
        keys_df = rows.select(*keys)
        if keys_df.dtypes != parents.select(*keys).dtypes:
            # Equal numbers of different types hash differently, so the two sides would disagree on the hot keys.
            raise TypeError(f"the keys {keys} must have the same types on both sides")
        if fits_broadcast(parents):
            joined = joined.join(parents, keys, how)
        elif fits_broadcast(keys_df):
            # Small left side, large parent table: filter the parents during the scan to avoid shuffling them.
            joined = joined.join(parents.join(keys_df, keys, "left_semi"), keys, how)
        elif (is_hot := get_hot_key_predicates()[index]) is not None:
            joined = _salted_join(joined, parents, keys, is_hot, how)
        else:
            joined = joined.join(parents, keys, how)
    return joined


def semi_join(
    rows: DataFrame, keys_df: DataFrame, *, is_sifted: bool = False
) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, using null-safe equality.

    Set ``is_sifted`` if ``rows`` already passed a Bloom filter on these keys, as a second pass would remove nothing.
    """
    if not (is_sifted or fits_broadcast(keys_df) or fits_broadcast(rows)):
        _, rows = split_by_bloom_filter(rows, keys_df)
    return _filter_by_keys(rows, keys_df, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``, the complement of ``semi_join``."""
    return _filter_by_keys(rows, keys_df, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches of ``keys_df``, without shuffling them."""
    flagged = with_bloom_flag(
        rows, keys_df, keys_df.count() if key_count is None else key_count
    )
    return flagged.filter(~col("_in_doubt")).drop("_in_doubt"), flagged.filter(
        "_in_doubt"
    ).drop("_in_doubt")


def with_bloom_flag(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add an ``_in_doubt`` flag, which is false only for rows that have no match in ``keys_df``.

    Each key sets one bit in a single-hash Bloom filter, so only rows whose bit is set need an exact join.
    """
    if rows.select(*keys_df.columns).dtypes != keys_df.dtypes:
        raise TypeError(
            f"the keys {keys_df.columns} must have the same types on both sides"
        )
    num_bits = min(BLOOM_BITS_PER_KEY * max(key_count, 1), MAX_BLOOM_BITS)
    bit_index = 1 + pmod(xxhash64(*keys_df.columns), lit(num_bits))
    position_cols = (
        bitmap_bucket_number(bit_index).alias("_page"),
        bitmap_bit_position(bit_index).cast("int").alias("_bit"),
    )
    buckets = keys_df.select(*position_cols).repartition("_page").groupBy("_page")
    bloom_filter = materialize(
        buckets.agg(bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    byte = substr("_bitmap", shiftright("_bit", 3) + 1, lit(1))
    is_set = bit_get(conv(F.hex(byte), 16, 10).cast("int"), col("_bit") % 8).eqNullSafe(
        1
    )
    joined = rows.select("*", *position_cols).join(
        broadcast(bloom_filter), "_page", "left"
    )
    return joined.select(*rows.columns, is_set.alias("_in_doubt"))


def with_salt(rows: DataFrame, is_hot: Column) -> DataFrame:
    """Add a ``_salt`` column that spreads each hot key's rows across all tasks.

    The salt is a deterministic hash of the row, so a retried task sends every row to the same partition.
    """
    salt = pmod(F.hash(*rows.columns), lit(_get_salt_count(rows)))
    return rows.withColumn("_salt", when(is_hot, salt).otherwise(0))


def replicate_hot_keys(parents: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate each hot key's row once for every salt value that ``with_salt`` can produce."""
    max_salt = when(is_hot, _get_salt_count(parents) - 1).otherwise(0)
    return parents.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def _build_hot_key_predicates(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Return the ``find_hot_keys`` predicate for each set of key columns, in a single pass over the rows."""
    hashes = [xxhash64(*keys) for keys in key_sets]
    sample = rows.select(array(*hashes).alias("hashes")).sample(SAMPLE_FRACTION, seed=0)
    counts = (
        sample.select(posexplode("hashes"))
        .groupingSets([["pos", "col"], ["pos"]], "pos", "col")
        .count()
    )
    # Each key set's subtotal row (null hash) has the largest count, so it is always within the limit.
    top_counts = (
        counts.orderBy(desc("count"))
        .limit((MAX_HOT_KEYS + 1) * len(key_sets))
        .collect()
    )
    sample_size = max((count for *_, count in top_counts), default=0)
    threshold = max(
        MIN_SAMPLE_HITS, sample_size / (2 * shuffle_partitions(rows.sparkSession))
    )
    hot_hashes_by_set = [[] for _ in key_sets]
    for index, key_hash, count in top_counts:
        if key_hash is not None and count >= threshold:
            hot_hashes_by_set[index].append(key_hash)
    return [
        key_hash.isin(hot_hashes) if hot_hashes else None
        for key_hash, hot_hashes in zip(hashes, hot_hashes_by_set)
    ]


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_key = struct(*keys_df.columns).alias("_key")
    return lookup(
        rows.select("*", join_key), keys_df.select(join_key), ["_key"], how
    ).drop("_key")


def _get_salt_count(rows: DataFrame) -> int:
    return max(64, shuffle_partitions(rows.sparkSession))


def _salted_join(
    rows: DataFrame, parents: DataFrame, keys: list[str], is_hot: Column, how: str
) -> DataFrame:
    return (
        with_salt(rows, is_hot)
        .join(replicate_hot_keys(parents, is_hot), [*keys, "_salt"], how)
        .drop("_salt")
    )
