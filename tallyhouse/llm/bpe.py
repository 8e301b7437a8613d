"""BPE encoding and decoding that exactly matches the ``tokenizers`` library.

Spark counts the words in the corpus, and the most frequent are compiled with their token ids into a
lexicon: a finite-state transducer that each executor memory-maps. Other words fall back to the
vocabulary's merge rules, so the lexicon never affects the output. Each distinct word is encoded only
once per chunk of texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from tallyhouse.llm.batches import (
    to_list_array,
    rechunk_arrays,
    sizes_to_offsets,
    get_value_lengths,
)
from tallyhouse.llm.transducer import Transducer, compile_transducer
from tallyhouse.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary, merge_in_row_order
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import (
    materialize_result,
    create_scratch_folder,
    scratch_scope,
)

CHUNK_BYTES = 2**22
CHUNK_TOKEN_IDS = 2**19


@dataclass(frozen=True)
class Codec:
    """BPE encoder and decoder backed by a broadcast vocabulary and an optional lexicon file."""

    shared: Broadcast
    lexicon: str | None = None

    @staticmethod
    def read(spark: SparkSession, path: str | Path) -> "Codec":
        # Broadcast only the fields, since executors would need to import the class to unpickle an instance.
        return Codec(spark.sparkContext.broadcast(vars(Vocabulary.read(path))))

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(**self.shared.value)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids (empty for null or empty text). Special tokens are parsed but not added."""

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.encode_array, rechunk_arrays(batches, CHUNK_BYTES))

        return encode.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens and skipping unknown ids. Null gives an empty string."""

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.vocabulary.decode, rechunk_arrays(batches, CHUNK_TOKEN_IDS))

        return decode.asNondeterministic()(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text, using a single Python worker for both steps."""

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in rechunk_arrays(
                map(self.encode_array, rechunk_arrays(batches, CHUNK_BYTES)),
                CHUNK_TOKEN_IDS,
            ):
                yield pa.StructArray.from_arrays(
                    [ids, self.vocabulary.decode(ids)], ["ids", "decoded"]
                )

        return round_trip.asNondeterministic()(text)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. Equivalent to ``encode``, for code already running on an executor."""
        vocabulary = self.vocabulary
        text_chunks, chunk_words, words = vocabulary.split(texts)
        in_lexicon, parts = np.zeros(len(words), bool), []
        if self.lexicon:
            in_lexicon, ids = Transducer(SparkFiles.get(self.lexicon)).look_up(words)
            parts.append((np.flatnonzero(in_lexicon), ids))
        parts.append(
            (np.flatnonzero(~in_lexicon), vocabulary.merge(words.filter(~in_lexicon)))
        )
        return _expand_indices(
            text_chunks, _expand_indices(chunk_words, merge_in_row_order(parts))
        )


@scratch_scope()
def with_lexicon(codec: Codec, docs: DataFrame, size: int = 65_536) -> Codec:
    """Return a copy of the codec with a lexicon of up to ``size`` of the most frequent words in ``text``.

    Words with the same count are either all included or all excluded.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in rechunk_arrays((batch["text"] for batch in batches), CHUNK_BYTES):
            text_chunks, chunk_words, words = codec.vocabulary.split(texts)
            chunk_counts = np.bincount(
                text_chunks.flatten(), minlength=len(chunk_words)
            )
            counts = np.bincount(
                chunk_words.flatten(),
                np.repeat(chunk_counts, get_value_lengths(chunk_words)),
                len(words),
            )
            is_short = (get_value_lengths(words) > 0) & (
                get_value_lengths(words) <= SHORT_WORD_BYTES
            )
            yield pa.record_batch(
                {"word": words, "count": counts.astype(np.int64)}
            ).filter(is_short)

    spark = docs.sparkSession
    partial_counts_df = docs.select("text").mapInArrow(
        count_words, "word binary, count bigint"
    )
    word_counts_df = materialize_result(
        spark,
        lambda: partial_counts_df.groupBy("word").agg(F.sum("count").alias("uses")),
    )
    words = _get_most_frequent_words(word_counts_df, size)
    ids = codec.vocabulary.merge(pa.array(words, pa.binary())).to_pylist()
    # Keep the file in shared storage so that executors added later can still fetch it.
    folder = create_scratch_folder(spark, "lexicon")
    filename = f"lexicon-{uuid4().hex}.fst"
    FileSystem(spark, folder).create(
        f"{folder}/{filename}", compile_transducer(dict(zip(words, ids)))
    )
    spark.sparkContext.addFile(f"{folder}/{filename}")
    return replace(codec, lexicon=filename)


def _get_most_frequent_words(word_counts_df: DataFrame, size: int) -> list[bytes]:
    """Return the most frequent words, using the lowest ``uses`` threshold that selects at most ``size`` words.

    The threshold is derived from a histogram, because a direct top-k query would send ``size`` words
    from every partition to a single task.
    """
    histogram = dict(
        word_counts_df.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(size)
        .collect()
    )
    thresholds = [
        frequency
        for frequency, n_words in zip(histogram, accumulate(histogram.values()))
        if n_words <= size
    ]
    if not thresholds:
        return []
    return sorted(
        bytes(word)
        for (word,) in word_counts_df.filter(col("uses") >= thresholds[-1])
        .select("word")
        .collect()
    )


def _expand_indices(indices: pa.ListArray, entries: pa.ListArray) -> pa.ListArray:
    """Replace each list of indices with the concatenation of the entries it refers to."""
    selected = entries.take(indices.flatten())
    return to_list_array(
        selected.flatten(),
        np.diff(
            selected.offsets.to_numpy()[sizes_to_offsets(get_value_lengths(indices))]
        ),
    )
