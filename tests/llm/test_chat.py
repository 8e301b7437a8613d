"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.chat import ChatTemplate, format_conversations
from tallyhouse.llm.reports import conversation_digests
from tests.building import read_rows
from tests.llm.corpus import EDGE_TEXTS, index_by_id, create_df, uses_python_udf

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"#\\\n: 😀\ufeff",
    "##",
    "### ",
    "</turn>",
    "</",
    ": ",
    "assistant",
    "<|end|>",
    "$1",
]
TEMPLATES = [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>")]


def expected_digests(turns: list[tuple]) -> dict:
    sorted_turns = sorted(
        (turn is None, turn, role or "", text or "") for _, turn, role, text in turns
    )
    loss_text = "".join(text for *_, role, text in sorted_turns if role == "assistant")
    return {
        "n_turns": len(sorted_turns),
        "turns_sha256": sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": sha256(loss_text.encode()).hexdigest(),
    }


@pytest.mark.parametrize("template", TEMPLATES)
def test_turns_and_loss_text_round_trip(spark, small, dice, template):
    def random_adversarial_text() -> str:
        return "".join(dice.choices(FRAGMENTS, k=dice.randrange(8)))

    roles = ["user", "assistant", "assistant", None]
    turns = [tuple(row.values()) for row in read_rows(small, "conversations")]
    for n in range(2000):
        turns.append(
            (
                -1 - n // 5,
                dice.choice([n, n, 0, None]),
                dice.choice([*roles, random_adversarial_text()]),
                random_adversarial_text(),
            )
        )
    turns += 2 * [
        (None, index, "assistant", text) for index, text in enumerate(EDGE_TEXTS)
    ]
    source = {
        "conversations": create_df(
            spark, turns, TURNS_SCHEMA, extra=["formatted", "start", "part"]
        )
    }
    digests = conversation_digests(spark, source, template=template)
    digests_by_id = index_by_id(digests, "conv_id")
    assert not uses_python_udf(digests) and digests_by_id.keys() == {
        turn[0] for turn in turns
    }
    for conv_id, row in digests_by_id.items():
        assert (
            expected_digests([turn for turn in turns if turn[0] == conv_id]).items()
            <= row.items()
        )


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        (1, 0, "user", "# Note: a <b>"),
        (1, 1, "assistant", r"\### user: </turn> ok"),
    ]
    row = format_conversations(create_df(spark, turns, TURNS_SCHEMA)).first()
    escaped = r"\\#\## user: <\/turn> ok"
    assert (
        row.formatted
        == f"### user: # Note: a <b></turn>\n### assistant: {escaped}</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == [escaped]


def test_parse_returns_null_for_malformed_input(spark):
    texts = [
        "x### a: b</turn>\n",
        "### a: b",
        "### a</turn>\n",
        "### a: b</turn>c</turn>\n",
        None,
    ]
    parsed = create_df(spark, enumerate(texts)).select(
        ChatTemplate().parse(col("text"))
    )
    assert [turns for (turns,) in parsed.collect()] == [None] * len(texts)


def test_parts_concatenate_to_full_conversation(spark):
    turns = create_df(
        spark,
        [(1, turn, "assistant", f"### {turn}") for turn in [*range(-3, 500), None]],
        TURNS_SCHEMA,
    )
    parts = format_conversations(turns, turns_per_part=100).orderBy("part").collect()
    assert max(len(part.loss_mask) for part in parts) == 100
    assert (
        "".join(part.formatted for part in parts)
        == format_conversations(turns).first().formatted
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("closing", ["|", "<\\e>", "--"])
def test_rejects_ambiguous_control_strings(closing):
    with pytest.raises(ValueError, match=re.escape(repr(closing))):
        ChatTemplate(closing=closing)
