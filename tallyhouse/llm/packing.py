"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence capacity.

Spark computes a histogram of piece lengths, ``complements`` turns it into packing patterns, and each
piece is assigned a slot by its rank among pieces of the same length. The packing is therefore global
across the corpus, while the driver never holds anything larger than the patterns.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    get_value_lengths,
)
from tallyhouse.llm.bpe import CHUNK_BYTES, Codec
from tallyhouse.llm.complements import PackingPattern, plan_sequences
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenise_into_pieces(
    docs: DataFrame, codec: Codec, *, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into pieces of ``capacity`` tokens (the last may be shorter).

    Each piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` token offset, a ``length``,
    and ``tokens`` encoded as little-endian 32-bit integers. A null or empty text yields one piece
    containing only ``end_id``. Duplicate rows and rows with a null id are retained.
    """

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                get_value_lengths(batch["text"]), CHUNK_BYTES
            ):
                token_ids = codec.encode_array(batch["text"][chunk])
                token_counts = get_value_lengths(token_ids).astype(np.int64)
                terminated_ids = np.insert(
                    token_ids.flatten().to_numpy(),
                    sizes_to_offsets(token_counts)[1:],
                    end_id,
                ).astype("<u4")
                piece_counts = token_counts // capacity + 1
                row_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[row_idx] + 1 - piece_idx * capacity, capacity
                )
                buffers = [
                    None,
                    pa.py_buffer(sizes_to_offsets(4 * lengths).astype(np.int32)),
                    pa.py_buffer(terminated_ids),
                ]
                tokens = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
                columns = [
                    batch["doc_id"][chunk].take(row_idx),
                    piece_idx.astype(np.int32),
                    piece_idx * capacity,
                    lengths,
                    tokens,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "tokens"]
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenise_batches, schema
    )


def pack(pieces: DataFrame, *, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, overwriting any existing columns so named.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal ``length`` are
    interchangeable and are assigned by a hash of ``doc_id`` and ``piece``; duplicate rows each get their
    own position. Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    length_counts = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = np.array(
        list(_iter_slots(plan_sequences(length_counts, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))

    # Lengths can be heavily skewed, so rank within salted partitions and add cumulative offsets to get global ranks.
    salt = pmod(xxhash64("doc_id", "piece"), lit(shuffle_partitions(spark))).alias(
        "share"
    )
    salted = pieces.select("length", salt, struct("*").alias("row"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    rank_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("earlier"))
    )
    salted_window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece", xxhash64("row")
    )
    rank_in_slot = col("earlier") + col("number") - 1 - col("first_rank")
    sequence_id = col("first_sequence") + floor(rank_in_slot / col("per_sequence"))
    offset = col("first_offset") + rank_in_slot % col("per_sequence") * col("length")
    return (
        salted.withColumn("number", row_number().over(salted_window))
        .join(rank_offsets, ["length", "share"])
        # Safe to broadcast: each pattern nearly exhausts one length, so the capacity bounds the slot table's size.
        .join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("pieces")))
        .select(
            col("row")
            .withField("sequence_id", sequence_id)
            .withField("offset", offset)
            .alias("row")
        )
        .select("row.*")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and ordered ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    tokens = aggregate(pieces.tokens, lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        tokens.alias("tokens"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            yield length, assigned_counts[
                length
            ], per_sequence * pattern.sequences, per_sequence, first_sequence, offset
            assigned_counts[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        first_sequence += pattern.sequences
