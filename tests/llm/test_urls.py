"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.llm.boosting import BoostedTrees, bin_features
from tallyhouse.llm.urls import ALLOW, BLOCK, UrlRule, UrlModel
from tests.llm.corpus import index_by_id, create_df, uses_python_udf

LABELLED_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]


def generate_labelled_urls(rng, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs. Each blocked kind differs in one feature: TLD, digits, query parameters or path depth."""

    def generate_url(kind: int) -> str:
        name = (
            f"{rng.getrandbits(40)}"
            if kind == 1
            else "".join(rng.choices(["ta", "lo", "mi", "ren", "so"], k=5))
        )
        path = "/".join(
            rng.choices(["news", "shop", "a"], k=6 if kind == 3 else rng.randint(1, 3))
        )
        query = "&".join(
            f"{key}=x" for key in "abcdef"[: 5 if kind == 2 else rng.randrange(3)]
        )
        return f"https://{name}.{'tesx' if kind == 0 else 'test'}/{path}?{query}"

    return [(generate_url(kind), kind < 4) for kind in rng.choices(range(10), k=count)]


@pytest.fixture(scope="module")
def untrained(spark) -> UrlModel:
    return UrlModel.fit(create_df(spark, [], LABELLED_SCHEMA))


def test_classifies_held_out_urls_accurately(spark, dice):
    model = UrlModel.fit(
        create_df(
            spark,
            [*generate_labelled_urls(dice, 1500), (None, True), ("x", None)],
            LABELLED_SCHEMA,
        ),
        rounds=4,
    )
    result_df = model.judge(
        create_df(spark, generate_labelled_urls(dice, 500), LABELLED_SCHEMA)
    )
    assert not uses_python_udf(result_df)
    assert result_df.filter(col("blocked") == (col("verdict") == BLOCK)).count() >= 490


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "x://É.example.com/de/://y\n": (
            "É.example.com",
            "/de/://y\n",
            "example.com/de/",
            BLOCK,
        ),
        f"://{'a' * 50_000}/{'b.' * 50_000}": (
            "a" * 50_000,
            "/" + "b." * 50_000,
            None,
            ALLOW,
        ),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = create_df(
        spark,
        enumerate(2 * list(cases)),
        PAGES_SCHEMA,
        extra=["host", "row", "bins", "domain"],
    )
    result = index_by_id(untrained.judge(pages_df, RULES), "page_id").values()
    assert len(result) == 2 * len(cases)
    for row in result:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[
            row["url"]
        ]
        assert (row["row"], row["bins"], row["domain"]) == ("row", "bins", "domain")


def test_empty_input_returns_no_rows(spark, untrained):
    assert untrained.judge(create_df(spark, [], PAGES_SCHEMA)).isEmpty()


def test_trees_do_not_depend_on_partitioning(spark):
    label = expr("id % 7 > id / 60").alias("label")
    train_df = spark.range(300).select(bin_features([col("id") % 7, col("id")]), label)
    model_a, model_b = (
        BoostedTrees.fit(train_df.repartition(n), rounds=2, depth=2, learning_rate=0.5)
        for n in (1, 5)
    )
    assert model_a == model_b and len(model_a.trees) == 2
