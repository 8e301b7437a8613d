"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256
from itertools import product
from math import log

from tallyhouse.llm.pii import PII_DETECTORS, PiiDetector, RedactionPolicy, sanitise
from tallyhouse.llm.reports import personal_data
from tests.llm.corpus import EDGE_TEXTS, index_by_id, create_df, uses_python_udf

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FRAGMENTS = [
    *"a_.1+- (😀",
    "@b.c",
    "25",
    "256",
    ".0",
    "4111111111111111",
    "+1 555 0100 22",
]


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def test_detected_identifiers_match_reference_regexes(spark, documents, dice):
    texts = [
        "".join(dice.choices(FRAGMENTS, k=dice.randrange(25))) for _ in range(2000)
    ]
    texts += [
        None,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4.5.6.7.8 1.2.3.99999999999",
        *(doc["text"] for doc in documents),
    ]
    report_df = personal_data(
        spark, {"documents": create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)}
    )
    result = index_by_id(report_df)
    assert not uses_python_udf(report_df) and len(result) == len(texts)
    for doc_id, text in enumerate(texts):
        spans = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in DEFINITIONS.items()
        }
        expected_spans = ",".join(sum(spans.values(), []))
        assert re.sub(",?term:.*", "", result[doc_id]["spans"]) == expected_spans, text
        assert (
            result[doc_id]["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
        )
        assert all(result[doc_id][f"n_{kind}"] == len(spans[kind]) for kind in spans)


def test_disclosing_terms_are_generalised_or_redacted(spark, as_if_large):
    clean_texts = [f"The teacher wrote to the office, part {i}." for i in range(60)]
    disclosing_texts = [
        "Zyxwa the teapotter wrote from zy@example.org once." + " to" * 30 + " ZYXWA",
        "Ask the teapotter Zyxwa: ZY@example.org",
    ]
    duplicate_texts = 2 * ["Quorrel is at 10.0.0.1"]
    result = index_by_id(
        sanitise(
            create_df(
                spark, enumerate([*disclosing_texts, *duplicate_texts, *clean_texts])
            )
        )
    )
    assert [result[doc_id]["text"] for doc_id in sorted(result)] == [
        "[REDACTED] the tea* wrote [REDACTED] [EMAIL] [REDACTED]."
        + " to" * 30
        + " [REDACTED]",
        "[REDACTED] the tea* [REDACTED]: [EMAIL]",
        *2 * ["[REDACTED] [REDACTED] [REDACTED] [IP]"],
        *clean_texts,
    ]


def test_term_entity_cooccurrence_covers_whole_document(spark):
    filler = " to" * 30
    expected = {
        f"Zyxwa{filler} zy@example.org": f"[REDACTED]{filler} [EMAIL]",
        f"zy@example.org{filler} Zyxwa": f"[EMAIL]{filler} [REDACTED]",
        "4111 1111 1111 1111, exp 12/27, holder Vontry": "[CARD], exp 12/27, holder [REDACTED]",
        "Vontry, exp 12/27, 4111111111111111": "[REDACTED], exp 12/27, [CARD]",
        "Quorrel 10.0.0.1": "[REDACTED] [IP]",
        "10.0.0.1 Quorrel": "[IP] [REDACTED]",
        f"Quorrel{filler} 10.0.0.1": f"[REDACTED]{filler} [IP]",
        **{text: text for text in (f"exp to holder {i}" for i in range(60))},
    }
    result = index_by_id(sanitise(create_df(spark, enumerate(expected))))
    assert [result[doc_id]["text"] for doc_id in sorted(result)] == list(
        expected.values()
    )


def test_single_document_entity_is_scored_like_other_entities(spark):
    clean_texts = [f"The office is at number {i}." for i in range(60)]
    texts = [
        *2 * ["Quorrel is at 10.0.0.1"],
        "Zyxwa is at zy@example.org",
        *clean_texts,
    ]
    result = index_by_id(sanitise(create_df(spark, enumerate(texts))))
    expected = [
        *2 * ["[REDACTED] is at [IP]"],
        "[REDACTED] is at [EMAIL]",
        *clean_texts,
    ]
    assert [result[doc_id]["text"] for doc_id in sorted(result)] == expected


def test_sanitised_terms_match_brute_force(spark, dice, as_if_large):
    vocabulary = list(map("".join, product("abcdefg", repeat=3)))
    weights = [1 / rank for rank in range(1, 344)]
    addresses = [f"10.0.0.{i}" for i in range(100)]
    docs = [
        (
            dice.choices(vocabulary, weights, k=30),
            dice.choices(addresses, weights[:100], k=dice.randrange(4)),
        )
        for _ in range(150)
    ]
    docs += dice.choices(docs, k=30)
    term_doc_freq = Counter(term for terms, _ in docs for term in set(terms))
    entity_doc_freq = Counter(
        entity for _, entities in docs for entity in set(entities)
    )
    pair_doc_freq = Counter(pair for doc in docs for pair in set(product(*doc)))

    def discloses(term: str, entity: str) -> bool:
        mutual_information = log(
            len(docs)
            * pair_doc_freq[term, entity]
            / (term_doc_freq[term] * entity_doc_freq[entity])
        )
        return (
            mutual_information / log(len(docs) / entity_doc_freq[entity])
            >= RedactionPolicy().max_disclosure
        )

    texts = [", ".join(terms + entities) for terms, entities in docs]
    result = index_by_id(sanitise(create_df(spark, enumerate(texts))))
    expected = [
        [term for term in terms if any(discloses(term, entity) for entity in entities)]
        for terms, entities in docs
    ]
    assert any(expected) and expected == [
        [
            text[span["start"] : span["end"]]
            for span in result[doc_id]["spans"]
            if span["kind"] == "term"
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_long_list_of_names_and_emails_is_fully_redacted(spark):
    names = list(map("".join, product("abcdefghijkl", repeat=4)))
    texts = [
        "".join(f"{name} at {name}@example.org\n" for name in names),
        *9 * ["at home"],
    ]
    result = index_by_id(sanitise(create_df(spark, enumerate(texts))))
    assert Counter(result[0]["text"].splitlines()) == {
        "[REDACTED] at [EMAIL]": len(names)
    }


def test_handles_edge_cases_overlapping_spans_and_long_inputs(spark):
    expected = {
        **{
            text: text
            for text in [
                *EDGE_TEXTS,
                "7" * 200_000,
                "1 " * 100_000,
                "a." * 100_000,
                "+1" + "(" * 100_000,
            ]
        },
        "\ufeff😀 +4222222222222 \ufeffé": "\ufeff😀 [PHONE] \ufeffé",
        "me@10.0.0.1, case K-77": "[EMAIL], [REDACTED] [CASE]",
        "x@y.zz é " * 20_000: "[EMAIL] é " * 20_000,
        "a@" + "b." * 50_000: "[EMAIL].",
    }
    docs_df = create_df(
        spark, 2 * [(None, text) for text in expected], extra=["spans", "digest", "row"]
    )
    result = sanitise(
        docs_df, RedactionPolicy([*PII_DETECTORS, PiiDetector("case", "K-[0-9]+")])
    ).toArrow()
    assert Counter(result["text"].to_pylist()) == Counter(2 * list(expected.values()))
    assert result.column_names == docs_df.columns and set(
        result["digest"].to_pylist()
    ) == {"digest"}


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_df(spark, [])).isEmpty()
