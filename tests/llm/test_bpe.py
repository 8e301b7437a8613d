import pickle
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import Codec, with_lexicon
from tallyhouse.llm.reports import token_digests
from tallyhouse.llm.tables import resolve_tokenizer_path
from tallyhouse.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import EDGE_TEXTS, index_by_id, create_df

HARD_TEXTS = [
    "It's we'LL 'tis x'S ''s don't",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ e\u0301 \u0301 Å ﬁ ½ ² 12345",
    "a\x1cb\x85c\u2028d\u200be\ufeff\x0b\x0c",
    "aaaaaaa " + "ab" * 300 + " " + "!" * 100,
    " ".join(f"{chr(code)} a{chr(code)} {chr(code)}a" for code in range(0x250)),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


def test_token_digests_match_reference_tokenizer(spark, small, documents, tokenizer):
    digests_by_id = index_by_id(token_digests(spark, small))
    for doc in documents:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert list(digests_by_id[doc["doc_id"]].values())[1:] == [
            len(ids),
            *(sha256(t.encode()).hexdigest() for t in texts),
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_with_partial_lexicon(spark, name):
    path = resolve_tokenizer_path().with_name(name)
    docs = create_df(
        spark, enumerate(2 * [*HARD_TEXTS, *EDGE_TEXTS]), extra=["word", "count"]
    )
    codec = with_lexicon(Codec.read(spark, path), docs, size=200)
    reference = Tokenizer.from_file(str(path))
    assert Transducer(SparkFiles.get(codec.lexicon)).look_up(pa.array([b"a"]))[0].all()
    for row in (
        docs.withColumn("ids", codec.encode("text"))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    ):
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)


@settings(deadline=None, database=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("aB'sé.<| \n1"), min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(codec, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode_array(pa.array(texts)).to_pylist() == expected


def test_executors_can_load_vocabulary_without_package(codec):
    assert b"tallyhouse." not in pickle.dumps(codec.shared.value)


def test_decode_skips_unknown_ids(spark, codec):
    ids_df = create_df(
        spark,
        [(0, None), (1, [0, None, 10**6, -1, 1])],
        "doc_id bigint, ids array<int>",
    )
    assert sorted(text for (text,) in ids_df.select(codec.decode("ids")).collect()) == [
        "",
        '! "',
    ]


def test_empty_lexicon_does_not_change_encoding(spark, codec, tokenizer):
    empty_lexicon_codec = with_lexicon(codec, create_df(spark, []))
    (ids,) = (
        create_df(spark, [(1, "some words")])
        .select(empty_lexicon_codec.encode("text"))
        .first()
    )
    assert ids == tokenizer.encode("some words").ids


@pytest.mark.parametrize(
    ("size", "expected"), [(1, ""), (2, "ab"), (4, "abc"), (5, "abcde")]
)
def test_lexicon_keeps_most_frequent_words_without_splitting_ties(
    spark, codec, size, expected
):
    lexicon = with_lexicon(
        codec, create_df(spark, enumerate(["a b c d", "a b c e", "a b"])), size=size
    ).lexicon
    is_known, _ = Transducer(SparkFiles.get(lexicon)).look_up(
        pa.array(list("abcde"), pa.binary())
    )
    assert is_known.tolist() == [word in expected for word in "abcde"]


def build_transducer(lexicon: dict, folder) -> Transducer:
    (folder / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(folder / "lexicon")


WORDS = st.lists(st.sampled_from([0, 1, 255]), max_size=5).map(bytes)


@settings(deadline=None, database=None)
@given(
    lexicon=st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=4)),
    others=st.lists(WORDS),
)
def test_transducer_lookup_matches_lexicon(tmp_path_factory, lexicon, others):
    words = [*others, *lexicon]
    is_known, ids = build_transducer(
        lexicon, tmp_path_factory.mktemp("lexicon")
    ).look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_transducer_shares_common_suffixes(tmp_path):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    lexicon = {
        prefix + b"alk" + suffix: [a, b]
        for prefix, a in prefixes.items()
        for suffix, b in {b"ed": 8, b"ing": 9}.items()
    }
    assert (
        len(build_transducer(lexicon, tmp_path).keys)
        == len("wtb" + "alk" + "ed" + "ing") + 1
    )
