"""Reports that run each operator on a full source table and summarise long outputs as counts and digests.

Use them to preview an operator's effect on a corpus, or to compare two runs or tools row by row
without storing the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.llm.bpe import Codec, with_lexicon
from tallyhouse.llm.chat import ChatTemplate, format_conversations, extract_trained_text
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.language import LanguageModel
from tallyhouse.llm.minhash import find_near_duplicate_groups
from tallyhouse.llm.packing import pack, tokenise_into_pieces
from tallyhouse.llm.pii import PII_DETECTORS, TERM_KIND, sanitise
from tallyhouse.llm.search import Forest, to_fixed_point
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tables import (
    END_OF_DOCUMENT_ID,
    read_corpus,
    resolve_tokenizer_path,
)
from tallyhouse.llm.words import WHITESPACE_PATTERN
from tallyhouse.sources.tables import Source


def conversation_digests(
    spark: SparkSession, source: Source, *, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation and return counts and digests of the turns and trained text parsed back from it."""
    formatted = col("formatted")
    parsed = format_conversations(
        read_corpus(spark, source, "conversations"), template
    ).withColumns(
        {
            "turns": template.parse(formatted),
            "trained": extract_trained_text(formatted, col("loss_mask")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )


def packed_pieces(
    spark: SparkSession, source: Source, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    codec = Codec.read(spark, resolve_tokenizer_path(tokenizer))
    pieces = tokenise_into_pieces(
        read_corpus(spark, source, "documents"), codec, end_id=END_OF_DOCUMENT_ID
    )
    return pack(pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"))


def document_languages(
    spark: SparkSession, source: Source, *, folds: int = 5
) -> DataFrame:
    """Predict each document's language. One of the ``folds`` is ``held_out`` from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % folds == 0
    docs = read_corpus(spark, source, "documents").withColumn("held_out", is_held_out)
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_near_duplicate_groups(read_corpus(spark, source, "documents")).drop(
        "digest"
    )


def nearest_embeddings(
    spark: SparkSession, source: Source, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the exact top-k neighbours of those whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, source, "embeddings").select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return Forest.build(vectors).search(queries, k)


def near_duplicate_embeddings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each embedding's near duplicates within its label, its group, and whether deduplication retains it."""
    return find_near_duplicate_vectors(read_corpus(spark, source, "embeddings"))


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of words removed from each document as repeated passages and a digest of the remaining words."""
    normalised_text = trim(
        regexp_replace(null_to_empty("text"), WHITESPACE_PATTERN, " ")
    )
    deduplicated = remove_repeated_passages(
        read_corpus(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, source: Source, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus(spark, source, "documents")
    codec = with_lexicon(Codec.read(spark, resolve_tokenizer_path(tokenizer)), docs)
    encoded = docs.select("doc_id", codec.round_trip("text").alias("tokens")).select(
        "doc_id", "tokens.*"
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the PII offsets, and all redacted spans."""
    kinds = [detector.kind for detector in PII_DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(
        read_corpus(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(kinds), 256).alias("base_sha256"),
        format_spans([*kinds, TERM_KIND]).alias("spans"),
    )
