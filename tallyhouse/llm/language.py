"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each dictionary is raw sample text that Zstandard can back-reference. A long text would mostly
reference itself instead, so the whole text is split into segments that are compressed independently.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_set,
    create_map,
    desc,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    substr,
    xxhash64,
)

from tallyhouse.llm.batches import rechunk_arrays

UNDETERMINED = "und"

MAX_LANGUAGES = 512
SEGMENT_BYTES = 4096
CHUNK_BYTES = 2**21

# Zstandard stores short, barely compressible input raw, so all dictionaries would tie. Padding forces compression.
_PADDING = bytes(32)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content compression dictionary per language, ordered by descending language frequency."""

    dictionaries: Mapping[str, bytes]

    @staticmethod
    def fit(
        labelled: DataFrame, *, sample_docs: int = 1000, dictionary_chars: int = 2**17
    ) -> "LanguageModel":
        """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

        Samples up to ``sample_docs`` rows per language by a hash of ``doc_id`` and ``text``, and takes
        equal-length excerpts totalling ``dictionary_chars``, so model size does not grow with the corpus.
        """
        labelled = (
            labelled.select("doc_id", "lang", "text")
            .filter(col("text").rlike(r"\p{L}"))
            .dropna(subset="lang")
        )
        lang_counts = (
            labelled.groupBy("lang")
            .count()
            .orderBy(desc("count"), "lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
        if not lang_counts:
            return LanguageModel({})
        doc_count = create_map(*(lit(value) for row in lang_counts for value in row))[
            col("lang")
        ]
        sample_hash = pmod(xxhash64("doc_id", "text"), lit(2**53))
        excerpt_length = ceil(
            dictionary_chars / least(doc_count, lit(sample_docs))
        ).cast("int")
        excerpt_start = (
            pmod(
                sample_hash, greatest(length("text") - excerpt_length, lit(0)) + 1
            ).cast("int")
            + 1
        )
        sample = (
            # Downsample to a few times the sample size first, so a dominant language doesn't skew the window into one task.
            labelled.filter(sample_hash / 2**53 < (2 * sample_docs + 32) / doc_count)
            .select(
                "lang",
                sample_hash.alias("draw"),
                substr("text", excerpt_start, excerpt_length).alias("excerpt"),
            )
            .withColumn(
                "place",
                row_number().over(
                    Window.partitionBy("lang").orderBy("draw", "excerpt")
                ),
            )
            .filter(col("place") <= sample_docs)
            .groupBy("lang")
            .agg(array_join(sort_array(collect_set("excerpt")), " "))
        )
        text_by_lang = dict(sample.collect())
        languages = [
            language for language, _ in lang_counts if language in text_by_lang
        ]
        return LanguageModel(
            dict(
                zip(
                    languages,
                    _normalise_texts(
                        pa.array(map(text_by_lang.get, languages), pa.string())
                    ),
                )
            )
        )

    def identify(self, docs: DataFrame, *, min_margin: float = 0.01) -> DataFrame:
        """Add or overwrite ``lang_pred``, ``score`` and ``rejected``, computed from the full ``text``.

        The score is the margin ``1 - best / runner_up`` between compressed sizes. A text scoring below
        ``min_margin`` keeps its prediction but is rejected. Ties go to the more frequent language.
        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. An empty
        model labels every text ``und`` and rejects only those that are null or have no letters.
        """
        broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
            dict(self.dictionaries)
        )

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            languages = np.array([*broadcast_dicts.value, UNDETERMINED], object)
            # The margin needs a runner-up, so a single language is compared against a no-dictionary baseline.
            compressors = [
                _build_compressor(content)
                for content in [
                    *broadcast_dicts.value.values(),
                    *[b""] * (3 - len(languages)),
                ]
            ]
            for texts in rechunk_arrays(batches, CHUNK_BYTES):
                texts = texts.fill_null("")
                has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                )
                sizes = np.array(
                    [
                        _get_compressed_sizes(text, compressors)
                        for text in _normalise_texts(texts)
                    ]
                )
                best_idx = sizes[:, : len(broadcast_dicts.value) or 1].argmin(axis=1)
                margin = (
                    1
                    - sizes[np.arange(len(sizes)), best_idx]
                    / np.sort(sizes, axis=1)[:, 1]
                )
                lang_pred = pa.array(
                    languages[np.where(has_letter, best_idx, -1)], pa.string()
                )
                rejected = ~has_letter | (
                    (margin < min_margin) & bool(broadcast_dicts.value)
                )
                yield pa.StructArray.from_arrays(
                    [lang_pred, margin * has_letter, rejected], output_columns
                )

        output_columns = ["lang_pred", "score", "rejected"]
        predictions = docs.withColumn(
            "lang_pred", predict_language.asNondeterministic()("text")
        )
        return predictions.withColumns(
            {name: col("lang_pred")[name] for name in output_columns}
        )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase, strip digits and punctuation, and map whitespace to spaces, as these carry no language signal."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    return [
        text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        for text in lowercased.to_pylist()
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Syllable-length matches help distinguish languages, and the faster strategies skip them.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        search_log=2,
        hash_log=17,
        chain_log=17,
        window_log=(len(content) + 2 * SEGMENT_BYTES).bit_length(),
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _get_compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    segments = [
        text[start : start + SEGMENT_BYTES] + _PADDING
        for start in range(0, len(text) or 1, SEGMENT_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, segments))) for compressor in compressors
    ]
