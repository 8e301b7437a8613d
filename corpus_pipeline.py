"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Null, empty and duplicate rows are handled as
documented by each stage's operator in ``tallyhouse.llm``, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from tallyhouse.llm.bpe import Codec
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.minhash import drop_near_duplicates
from tallyhouse.llm.packing import pack, tokenise_into_pieces
from tallyhouse.llm.pii import sanitise
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import (
    END_OF_DOCUMENT_ID,
    read_corpus,
    resolve_tokenizer_path,
)
from tallyhouse.sources.scratch import materialize_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or don't clearly match any labelled language in the corpus."""
    identified_df = LanguageModel.fit(docs).identify(_to_operator_input(docs))
    return _restore_document_columns(
        identified_df.filter(~col("rejected")), changed=lit(False)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents left with no words as a result."""
    deduped_df = remove_repeated_passages(_to_operator_input(docs))
    changed = col("n_removed") > 0
    return _restore_document_columns(
        deduped_df.filter(~changed | (col("n_removed") < col("n_words"))), changed
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that could reveal them. No documents are dropped."""
    return _restore_document_columns(
        sanitise(_to_operator_input(docs)), changed=size("spans") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each piece's tokens and position in a training sequence."""
    return pack(
        tokenise_into_pieces(
            docs, Codec.read(spark, resolve_tokenizer_path()), end_id=END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in shared scratch space. It is deleted once the next stage's
    output is written, so intermediate copies of the corpus don't accumulate.
    """

    def run_stages(stages: Sequence[tuple[str, Callable]]) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir, "documents")
        *upstream_stages, (_, last_stage) = stages
        return materialize_result(
            spark, lambda: last_stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator input columns, nesting the others in ``rest`` to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _restore_document_columns(df: DataFrame, changed: Column) -> DataFrame:
    """Restore the original columns with the updated text, recomputing ``n_chars`` where ``changed`` is true."""
    n_chars = when(changed, length("text")).otherwise(col("rest.n_chars"))
    row = col("rest").withField("text", col("text")).withField("n_chars", n_chars)
    return df.select(row.alias("row")).select("row.*")
