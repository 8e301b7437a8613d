"""Partition the pairwise comparisons within arbitrarily large groups into tiles, each a pair of bounded-size blocks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import find_group_offsets
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize

TILE_KEYS = ("group", "low", "high")
TILE_SORT_KEYS = ("block", "node")
TILE_SCHEMA = "group bigint, low bigint, high bigint, block bigint, node bigint"


def tiled(members: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``node`` in a ``group`` to a ``block`` and replicate it to that block's (``low``, ``high``) tiles.

    The total ``weight`` of a block is roughly ``capacity``. A ``probe`` node is paired with every other
    node of its group in exactly one tile. Two non-probe nodes are never compared.
    """
    is_probe = col("probe")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least("weight", lit(capacity))).otherwise(0))
            / capacity
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("resting"),
    )
    num_probe_blocks = col("probing")
    num_non_probe_blocks = col("resting")
    node_hash = xxhash64("node")
    return (
        lookup(
            members,
            materialize(block_counts.filter(num_probe_blocks > 0)),
            ["group"],
            "inner",
        )
        .withColumn(
            "block",
            when(is_probe, pmod(node_hash, num_probe_blocks)).otherwise(
                num_probe_blocks + pmod(node_hash, num_non_probe_blocks)
            ),
        )
        .withColumn(
            "opposite",
            explode(
                sequence(
                    lit(0),
                    num_probe_blocks
                    + when(is_probe, num_non_probe_blocks).otherwise(0)
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "opposite"), "high": greatest("block", "opposite")}
        )
        .drop("probe", "weight", "probing", "resting", "opposite")
    )


def get_comparison_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the later rows to compare each row with. Expects complete, sorted tiles."""
    offsets = find_group_offsets(rows, TILE_KEYS)
    tile_sizes = np.diff(offsets)
    block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
    high_starts = offsets[:-1] + np.add.reduceat(block != high, offsets[:-1])
    range_starts = np.maximum(
        np.repeat(high_starts, tile_sizes), np.arange(len(rows)) + 1
    )
    return range_starts, np.where(
        block == low, np.repeat(offsets[1:], tile_sizes) - range_starts, 0
    )
