"""Redact PII and the terms from which the redacted values could be inferred.

Identifiers are detected by regex and treated as the protected entities. An entity c has information
content IC(c) = -log p(c), of which a co-occurring term t discloses PMI(c; t) = log(p(c, t) / (p(c) p(t))),
with probabilities estimated over all documents. A term whose PMI / IC ratio reaches a threshold is
generalised, or redacted if its generalisation could also reach the threshold (Sanchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization", 2016).

Uses only built-in SQL functions. Texts without PII contribute to the counts but are never shuffled or modified.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import extract_spans, evaluate_once, null_to_empty
from tallyhouse.operators.frames import stack
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize, materialize_result

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{M}]++"
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class PiiDetector:
    """Detects one kind of PII as the leftmost regex matches that pass validation."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    """Normalises all spellings of an entity to one canonical form."""

    def occurs_in(self, text: Column) -> Column:
        return exists(
            regexp_extract_all(text, lit(self.pattern), 0),
            lambda match: self.is_valid(match),
        )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(match)), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# Quantifiers are possessive and only start at the beginning of a run, so very long runs match in
# linear time without overflowing the stack.
PII_DETECTORS = (
    PiiDetector(
        "email", r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    PiiDetector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits),
)


def stem(term: Column) -> Column:
    """Generalise a term to its first three letters followed by a wildcard."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Configures which PII to detect and how much a term may disclose about it."""

    identifiers: Sequence[PiiDetector] = PII_DETECTORS
    max_disclosure: float = 0.9
    """PMI / IC ratio at or above which a term is sanitised. A ratio of 1 means it only occurs with the entity."""
    generalise: Callable[[Column], Column] = stem


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Mask PII in ``text`` and add or overwrite a ``spans`` column, preserving all other columns.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points of the original text, and a
    ``replacement``. Identifiers become placeholders such as ``[EMAIL]``. Spans of different kinds may
    overlap, and all are listed. A disclosing term is replaced throughout every text in which it
    co-occurs with its entity. Entities that appear in only one text get no special treatment: any word
    unique to that text identifies it, whether or not it is a name. Smaller corpora therefore have more
    ordinary words masked.

    Null and empty texts are returned unchanged with no spans. Rows are joined on their text alone, so
    ids may be null or duplicated, and identical texts get identical results.
    """
    has_pii = reduce(
        or_,
        (detector.occurs_in(null_to_empty("text")) for detector in policy.identifiers),
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    pii_docs = materialize(
        docs.filter(has_pii).select(digest, struct("*").alias("row"))
    )
    spans = materialize_result(
        docs.sparkSession,
        lambda: _find_redaction_spans(docs.select("text"), pii_docs, policy),
    )
    output_spans = transform("spans", lambda span: span.dropFields("resume"))
    row = (
        col("row")
        .withField("text", _mask_spans(col("row.text"), col("spans")))
        .withField("spans", output_spans)
    )
    masked = (
        lookup(pii_docs, spans, ["digest"], "inner")
        .select(row.alias("row"))
        .select("row.*")
    )
    return masked.union(docs.filter(~has_pii).withColumn("spans", array()))


def _find_redaction_spans(
    corpus: DataFrame, pii_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the sorted ``spans`` per text ``digest``. A span's ``resume`` is the maximum end of the preceding spans."""
    texts = materialize(
        pii_docs.groupBy("digest", "row.text").agg(count("*").alias("copies"))
    )
    mentions = materialize(
        _with_match_offsets(
            stack(
                _find_entity_candidates(texts, detector)
                for detector in policy.identifiers
            )
        )
    )
    disclosing_terms = materialize(
        _find_disclosing_terms(corpus, texts, mentions, policy)
    )
    words = _extract_matches(
        texts.join(disclosing_terms, "digest", "left_semi"), TERM_KIND, TERM_PATTERN
    )
    words = _with_match_offsets(
        words.withColumns({"term": lower("match"), "is_valid": lit(True)})
    )
    placeholder = concat(lit("["), upper("kind"), lit("]"))
    span_dfs = [
        mentions.withColumn("replacement", placeholder),
        words.join(disclosing_terms, ["digest", "term"]),
    ]

    span_window = Window.partitionBy("digest").orderBy(
        "start", desc("end"), col("kind") == TERM_KIND, "kind"
    )
    previous_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    span = struct("start", "resume", "end", "kind", "replacement")
    return (
        stack(
            df.select("digest", "kind", "start", "end", "replacement")
            for df in span_dfs
        )
        .withColumn("resume", previous_end)
        .filter((col("kind") != TERM_KIND) | (col("end") > col("resume")))
        .groupBy("digest")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )


def _extract_matches(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Return one row per regex ``match``, with its index (``number``) and the text since the previous match (``before``)."""

    def zip_with_matches(gaps: Column) -> Column:
        columns = regexp_extract_all("text", lit(pattern), 0), F.slice(
            gaps, 1, size(gaps) - 1
        )
        return arrays_zip(*columns).cast("array<struct<match: string, before: string>>")

    exploded = posexplode(
        evaluate_once(split("text", pattern), zip_with_matches)
    ).alias("number", "found")
    return (
        texts.select("digest", "copies", lit(kind).alias("kind"), exploded)
        .select("*", "found.*")
        .drop("found")
    )


def _find_entity_candidates(texts: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return all matches of the detector's pattern, with an ``entity`` hash for the valid ones."""
    entity = xxhash64("kind", detector.canonical(col("match")))
    return (
        _extract_matches(texts, detector.kind, detector.pattern)
        .withColumn("is_valid", detector.is_valid(col("match")))
        .withColumn("entity", when(col("is_valid"), entity))
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` offsets from a running sum of gap and match lengths, then drop invalid matches."""
    running_window = (
        Window.partitionBy("digest", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches.withColumn(
            "end", F.sum(length("before") + length("match")).over(running_window)
        )
        .withColumn("start", col("end") - length("match"))
        .filter("is_valid")
        .drop("number", "match", "before", "is_valid")
    )


def _explode_terms(text_col: str) -> Column:
    return explode(
        array_distinct(regexp_extract_all(lower(text_col), lit(TERM_PATTERN), 0))
    ).alias("term")


def _count_entity_documents(mentions: DataFrame) -> DataFrame:
    """Return each ``entity`` per text ``digest``, with its document frequency in ``with_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms. They are merged into
    one entity, keyed by a hash of those texts, to avoid quadratic cost on long address lists.
    """
    text_entities = mentions.select("digest", "copies", "entity").distinct()
    aggregations = F.sum("copies").alias("with_entity"), bit_xor(
        xxhash64("digest")
    ).alias("texts_hash")
    with_counts = lookup(
        text_entities,
        materialize(text_entities.groupBy("entity").agg(*aggregations)),
        ["entity"],
        "inner",
    )
    return with_counts.select(
        "digest", col("texts_hash").alias("entity"), "with_entity"
    ).distinct()


def _find_disclosing_terms(
    corpus: DataFrame, texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold per text ``digest``, with its ``replacement``."""
    num_docs = float(corpus.count())
    generalised_term = policy.generalise(col("term")).alias("general")

    def information_content(count_col: str) -> Column:
        return log(num_docs / col(count_col))

    def reaches_threshold(nats: Column) -> Column:
        return (
            F.round(try_divide(nats, information_content("with_entity")), 9)
            >= policy.max_disclosure
        )

    term_counts = materialize(
        corpus.select(_explode_terms("text"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    # A generalisation is in at least as many documents as its most frequent term, so this estimate is conservative.
    generalised_counts = materialize(
        term_counts.groupBy(generalised_term).agg(
            F.max("with_term").alias("with_general")
        )
    )
    entities = materialize(_count_entity_documents(mentions))

    # PMI is bounded by the term's information content, so pairs that fail this filter cannot reach the threshold.
    could_disclose = reaches_threshold(information_content("with_term"))
    # A text's most frequent entity is the easiest to disclose, so terms that fail for it are pruned before the join.
    max_entity_counts = entities.groupBy("digest").agg(
        F.max("with_entity").alias("with_entity")
    )
    words = texts.join(max_entity_counts, "digest").select(
        "digest", "copies", "with_entity", _explode_terms("text")
    )
    rare_terms = (
        lookup(words, term_counts, ["term"], "inner")
        .filter(could_disclose)
        .drop("with_entity")
    )
    candidate_pairs = materialize(
        rare_terms.join(entities, "digest").filter(could_disclose)
    )
    cooccurrence_counts = materialize(
        candidate_pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"))
        .select("*", generalised_term)
    )

    pmi = information_content("with_term") - log(col("with_entity") / col("with_both"))
    disclosing_pairs = (
        lookup(cooccurrence_counts, generalised_counts, ["general"]).filter(
            reaches_threshold(pmi)
        )
        # A generalisation's information content is an upper bound on what it can disclose about an entity.
        .select(
            "entity",
            "term",
            coalesce(
                ~reaches_threshold(information_content("with_general")), lit(False)
            ).alias("is_safe"),
        )
    )
    return (
        lookup(
            candidate_pairs, materialize(disclosing_pairs), ["entity", "term"], "inner"
        )
        .groupBy("digest", "term")
        .agg(
            when(bool_and("is_safe"), policy.generalise(col("term")))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement")
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Substitute each span with its replacement, skipping spans fully covered by earlier ones."""

    def gap_before(span: Column) -> Column:
        return struct(
            least(span.resume, span.start).alias("start"), span.start.alias("end")
        )

    def append_replacement(gap: Column, span: Column) -> Column:
        return when(span.end > span.resume, concat(gap, span.replacement))

    segments = zip_with(
        extract_spans(text, transform(spans, gap_before)), spans, append_replacement
    )
    return concat(
        array_join(segments, ""), substr(text, (array_max(spans.end) + 1).cast("int"))
    )
