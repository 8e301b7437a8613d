"""Exact, level-wise (Apriori) mining of frequent item pairs and triples.

Only frequent items are paired. Each task counts pairs across many baskets in bounded-size chunks, and
only the partial counts are shuffled. Triples are counted the same way, as pairs within the baskets
that contain a given prefix item.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    size,
    try_divide,
)

from tallyhouse.operators.skew import lookup
from tallyhouse.session import get_task_count
from tallyhouse.sources.scratch import materialize

MIN_BASKETS = 2
MAX_PAIRS_IN_MEMORY = 2_000_000


def find_frequent_itemsets(df: DataFrame, min_support: float) -> DataFrame:
    """Find the pairs and triples that occur in at least ``min_support`` of the baskets, and in no fewer than two.

    Takes rows of ``basket`` and string ``item``. Returns sorted ``items``, their count of ``baskets`` and their ``support``.
    """
    basket_items = materialize(df.select("basket", "item").distinct())
    basket_count, row_count = basket_items.agg(
        count_distinct("basket"), count("*")
    ).first()
    min_count = max(MIN_BASKETS, math.ceil(Fraction(str(min_support)) * basket_count))

    # There are at most (mean basket size / min_support) frequent items, which bounds even the largest basket.
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_count)
        .select("item")
    )
    baskets = materialize(
        lookup(basket_items, materialize(frequent_items), ["item"], "left_semi")
        .repartition(get_task_count(df.sparkSession, row_count), "basket")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter(size("items") >= 2)
    )
    pairs = materialize(
        _find_frequent_pairs(
            baskets.select(lit("").alias("prefix"), "items"), min_count
        )
    )

    # Apriori pruning: the first item of a frequent triple forms a frequent pair with each of the other two.
    extensions = pairs.groupBy(col("low").alias("prefix")).agg(
        collect_list("high").alias("partners")
    )
    # Keep the basket column so that baskets with identical items get different salts.
    baskets_by_prefix = baskets.filter(size("items") >= 3).select(
        explode("items").alias("prefix"), "items", "basket"
    )
    projected_baskets = lookup(
        baskets_by_prefix, extensions, ["prefix"], "inner"
    ).select("prefix", array_intersect("partners", "items").alias("items"))
    triples = _find_frequent_pairs(
        projected_baskets.sortWithinPartitions("prefix"), min_count
    )

    itemsets = pairs.select(array("low", "high").alias("items"), "baskets").unionByName(
        triples.select(array("prefix", "low", "high").alias("items"), "baskets")
    )
    return itemsets.withColumn("support", try_divide("baskets", lit(basket_count)))


def _find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """For each ``prefix``, find the item pairs ``low`` < ``high`` that co-occur in at least ``min_count`` of its baskets."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch["prefix"].dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(prefixes)]):
                prefix_baskets = batch["items"][start:end]
                items = prefix_baskets.flatten().dictionary_encode()
                for pairs in _iter_encoded_pairs(
                    items.indices.to_numpy(), prefix_baskets.value_lengths().to_numpy()
                ):
                    pairs, counts = np.unique(pairs, return_counts=True)
                    yield pa.record_batch(
                        {
                            "prefix": pa.repeat(batch["prefix"][start], len(pairs)),
                            "left": items.dictionary.take(pairs >> 32),
                            "right": items.dictionary.take(pairs & 0xFFFFFFFF),
                            "baskets": counts,
                        }
                    )

    return (
        baskets.mapInArrow(
            count_pairs, "prefix string, left string, right string, baskets bigint"
        )
        .groupBy(
            "prefix",
            least("left", "right").alias("low"),
            greatest("left", "right").alias("high"),
        )
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )


def _iter_encoded_pairs(
    items: np.ndarray, basket_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield chunks of item pairs from flattened baskets, each packed into an int64, by increasing distance within the basket."""
    remaining_counts = (
        np.repeat(np.cumsum(basket_sizes), basket_sizes) - np.arange(len(items)) - 1
    )
    positions = np.flatnonzero(remaining_counts)
    buffer = []
    distance = 1
    while len(positions):
        buffer.append(
            items[positions].astype(np.int64) << 32 | items[positions + distance]
        )
        positions = positions[remaining_counts[positions] > distance]
        distance = distance + 1
        if not len(positions) or sum(map(len, buffer)) >= MAX_PAIRS_IN_MEMORY:
            yield np.concatenate(buffer)
            buffer = []
