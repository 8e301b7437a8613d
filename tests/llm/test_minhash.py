from itertools import combinations
from unittest.mock import patch

import pytest

from tallyhouse.llm import minhash
from tallyhouse.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyhouse.llm.tiles import tiled
from tallyhouse.session import setting
from tests.llm.corpus import (
    EDGE_TEXTS,
    index_by_id,
    create_df,
    random_words,
    reference_connected_components,
    split_words,
)


def brute_force(texts: list[str | None]) -> dict[int, tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    }


def generate_near_duplicates(rng) -> list[str]:
    """Generate texts on both sides of the similarity threshold: a cluster, a chain, templated pages and boundary cases."""
    base, chain, template, boundary = (
        random_words(rng, count) for count in (120, 400, 70, 104)
    )
    cluster = [
        [rng.choice([word] * 59 + random_words(rng, 1)) for word in base]
        for _ in range(150)
    ]
    windows = [chain[start : start + 100] for start in range(0, 300, 12)]
    pages = [template + random_words(rng, rng.randint(8, 30)) for _ in range(60)]
    other_boundary = random_words(rng, 104)
    long_doc = random_words(rng, 6000)
    word_lists = [
        *cluster,
        *windows,
        *pages,
        boundary,
        boundary[:79],
        other_boundary,
        other_boundary[:78],
        long_doc,
        long_doc[500:],
    ]
    duplicates = 40 * ["One and the same short text"] + [
        "ONE and\tthe same short  TEXT"
    ]
    return [*map(" ".join, word_lists), *duplicates]


def test_groups_match_brute_force_when_posting_lists_span_tiles(
    spark, documents, dice, as_if_large, monkeypatch
):
    texts = [
        *generate_near_duplicates(dice),
        *EDGE_TEXTS,
        *EDGE_TEXTS,
        "É b",
        "é b",
        *(doc["text"] for doc in documents),
    ]
    dice.shuffle(texts)
    monkeypatch.setattr(minhash, "TEXTS_PER_BLOCK", 25)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"):
        result = index_by_id(
            find_near_duplicate_groups(
                create_df(spark, enumerate(texts), extra=["digest", "node", "kept"])
            )
        )
    groups = {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in result.items()
    }
    assert groups == brute_force(texts)


def get_tiled_members(spark, texts: list[str]) -> list:
    """Return the members of the comparison groups for unresolved texts, after checking the result against brute force."""
    members = []

    def tiled_spy(rows, capacity):
        members[:] = rows.collect()
        return tiled(rows, capacity)

    with patch.object(minhash, "tiled", tiled_spy):
        result = index_by_id(
            find_near_duplicate_groups(create_df(spark, enumerate(texts)))
        )
    groups = {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in result.items()
    }
    assert groups == brute_force(texts)
    return members


def test_cluster_near_threshold_is_compared_once_not_per_posting_list(spark, dice):
    base = random_words(dice, 200)
    variants = [
        [dice.choice([word] * 39 + random_words(dice, 1)) for word in base]
        for _ in range(200)
    ]
    members = get_tiled_members(spark, [" ".join(words) for words in (base, *variants)])
    assert len(variants) / 2 < len(members) < 2 * len(variants)


def test_posting_lists_with_common_centre_but_low_overlap_are_not_merged(spark, dice):
    lines = [random_words(dice, 12) for _ in range(150)]
    pages = [
        [word for line in dice.sample(lines, 12) for word in line] for _ in range(150)
    ]
    noise = [dice.choices(lines[0][:4], k=60) for _ in range(600)]
    word_lists = [*pages, *noise, *(words[4:] for words in noise[:100])]
    members = get_tiled_members(spark, [" ".join(words) for words in word_lists])
    assert {member.is_list for member in members} == {True, False}


def test_keeps_one_row_per_group_and_preserves_columns(spark, dice):
    text = " ".join(random_words(dice, 50))
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, None),
        (8, None),
        (9, "a"),
        (9, "b"),
    ]
    deduplicated = drop_near_duplicates(
        create_df(spark, rows, extra=["row", "digest", "repeat"])
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 2, 7, 8, 9]
    assert {tuple(row)[2:] for row in deduplicated} == {("row", "digest", "repeat")}


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).isEmpty()


def test_min_collisions_depends_on_allowed_false_negative_rate():
    assert (
        SimilarityConfig(miss_chance=1e-9).min_collisions
        < SimilarityConfig().min_collisions
        < 0.75 * 128
    )
    assert SimilarityConfig(percent=100).min_collisions == 128
    with pytest.raises(ValueError, match="cannot keep misses"):
        SimilarityConfig(coordinates=4)
