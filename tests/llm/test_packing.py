import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.complements import SubsetSumIndex, plan_sequences
from tallyhouse.llm.packing import (
    SEQUENCE_CAPACITY,
    pack,
    sequences,
    tokenise_into_pieces,
)
from tallyhouse.llm.reports import packed_pieces
from tallyhouse.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import EDGE_TEXTS, create_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def validate_and_count_sequences(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_documents_are_split_and_packed_near_lower_bound(spark, small, documents):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    expected = set()
    for doc in documents:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(
            range(0, len(token_ids), SEQUENCE_CAPACITY)
        ):
            piece = token_ids[start : start + SEQUENCE_CAPACITY]
            expected.add(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    pieces = packed_pieces(spark, small).toArrow().to_pylist()
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        validate_and_count_sequences(pieces, SEQUENCE_CAPACITY)
        <= sum(piece["length"] for piece in pieces) // SEQUENCE_CAPACITY + 2
    )


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_rows(spark, codec):
    docs = [
        *enumerate(EDGE_TEXTS),
        (3, "a"),
        (None, "a b c d e f g"),
        (None, "a b c d e f g h"),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    expected = Counter(
        token_id
        for _, text in docs
        for token_id in [*tokenizer.encode(text or "").ids, 7]
    )
    packed_df = pack(
        tokenise_into_pieces(
            create_df(spark, docs, extra=["length"]), codec, end_id=7, capacity=8
        ),
        capacity=8,
    )
    tokens = [
        np.frombuffer(row.tokens, "<u4") for row in sequences(packed_df).collect()
    ]
    assert (
        Counter(np.concatenate(tokens).tolist()) == expected
        and max(map(len, tokens)) == 8
    )


def test_packs_skewed_piece_lengths(spark, dice):
    rows = [
        (i % 900, 0, dice.choice([30, 30, dice.randint(1, 100)])) for i in range(3000)
    ]
    pieces = (
        pack(
            create_df(spark, rows, PIECES_SCHEMA, extra=["offset", "share", "row"]),
            capacity=100,
        )
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (piece["doc_id"], 0, piece["length"]) for piece in pieces
    ) == Counter(rows)
    assert validate_and_count_sequences(pieces, 100) and pieces[0]["share"] == "share"


def test_empty_input_returns_no_pieces(spark, codec):
    assert pack(tokenise_into_pieces(create_df(spark, []), codec, end_id=0)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(create_df(spark, [(1, 0, length)], PIECES_SCHEMA), capacity=10)


def test_exact_complements_pack_tighter_than_best_fit():
    assert (
        sum(
            pattern.sequences
            for pattern in plan_sequences({4: 10**9, 3: 2 * 10**9}, 10)
        )
        == 10**9
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=14), st.integers(1, 30), st.integers(0, 5))
def test_subset_sum_index_finds_fewest_pieces_that_fill_gap(lengths, gap, num_removed):
    index = SubsetSumIndex(Counter(lengths), 30)
    for length in lengths[:num_removed]:
        index.add(length, -1)
    solutions = [
        subset
        for size in (1, 2, 3)
        for subset in combinations(sorted(lengths[num_removed:]), size)
        if sum(subset) == gap
    ]
    result = index.complement(gap)
    assert (
        result is None
        if not solutions
        else result[::-1] in solutions and len(result) == len(solutions[0])
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 1000)))
def test_patterns_use_every_piece_once(counts):
    used = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert sum(lengths) <= 40
        used.update(lengths * repeats)
    assert used == counts
