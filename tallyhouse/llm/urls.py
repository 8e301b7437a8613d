"""URL filtering with explicit allow/block rules, falling back to boosted trees over lexical URL features.

Feature extraction, training and inference use only built-in SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    translate,
    when,
)

from tallyhouse.llm.boosting import BoostedTrees, bin_features
from tallyhouse.llm.columns import evaluate_once, null_to_empty
from tallyhouse.operators.skew import lookup_all
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Suffixes that are target-encoded as features, each mapped to its URL component and extraction pattern.
SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
}

# Smoothing prior: each suffix starts with this many pseudo-hosts, half of them blocked, so rare suffixes carry little weight.
PRIOR_HOSTS = 20


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    suffixes: DataFrame
    """Counts of labelled ``hosts`` and ``blocked`` hosts per ``kind`` and ``suffix``."""

    @staticmethod
    def fit(
        labelled_df: DataFrame,
        *,
        rounds: int = 8,
        depth: int = 3,
        learning_rate: float = 0.7,
    ) -> "UrlModel":
        """Train on all rows of ``url`` and the boolean label ``blocked``, ignoring rows with a null label."""
        urls = _with_url_parts(
            labelled_df.filter("blocked IS NOT NULL").select(
                "url", col("blocked").alias("label")
            )
        )
        suffix_stats = materialize(
            urls.unpivot(["host", "label"], list(SUFFIX_PATTERNS), "kind", "suffix")
            .groupBy("kind", "suffix", "host")
            .agg((2 * count_if("label") > count("*")).alias("label"))
            .groupBy("kind", "suffix")
            .agg(count("*").alias("hosts"), count_if("label").alias("blocked"))
        )
        trees = BoostedTrees.fit(
            _with_feature_bins(urls, suffix_stats),
            rounds=rounds,
            depth=depth,
            learning_rate=learning_rate,
        )
        return UrlModel(trees, suffix_stats)

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), *, threshold: float = 0.5
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance``, overwriting any existing ones.

        The longest rule that matches ``url`` applies, with ties going to the first. If none matches, the URL is
        blocked when its probability exceeds ``threshold``, which never happens for a model trained without labels.
        A URL that is null or has no ``://`` gets an empty host and path. Each row is classified independently.
        """
        host, path = col("host"), col("path")
        rule_decisions = (
            when(rule.fits(host, path), array(lit(str(rule)), lit(rule.verdict)))
            for rule in sorted(rules, key=lambda rule: -len(str(rule)))
        )
        model_decision = array(
            lit(None), when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
        )
        decision = coalesce(*rule_decisions, model_decision)
        classified_df = (
            _with_feature_bins(
                _with_url_parts(pages.select("url", struct("*").alias("row"))),
                self.suffixes,
            )
            .withColumn("block_chance", self.trees.probability())
            .withColumns({"rule": decision[0], "verdict": decision[1]})
        )
        row = col("row")
        for col_name in ("host", "path", "rule", "verdict", "block_chance"):
            row = row.withField(col_name, col(col_name))
        return classified_df.select(row.alias("row")).select("row.*")


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    return translate(
        regexp_extract(null_to_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = null_to_empty("url")
    parsed_df = urls.withColumns(
        {
            "url": url,
            "host": extract_host(url),
            "path": regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
        }
    )
    return parsed_df.withColumns(
        {
            kind: regexp_extract(part, pattern, 0)
            for kind, (part, pattern) in SUFFIX_PATTERNS.items()
        }
    )


def _with_feature_bins(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    features, lookups = _lexical_features(), []
    for kind in SUFFIX_PATTERNS:
        kind_stats = suffix_stats.filter(col("kind") == kind).drop("kind")
        lookups.append(
            (kind_stats.toDF(kind, f"{kind}_hosts", f"{kind}_blocked"), [kind])
        )
        hosts, blocked = (
            coalesce(f"{kind}_{stat}", lit(0)) for stat in ("hosts", "blocked")
        )
        # Round to 0.1 to avoid target leakage: a suffix seen on a single host would reveal that host's label.
        features += [
            F.round((blocked + PRIOR_HOSTS / 2) / (hosts + PRIOR_HOSTS), 1),
            floor(hosts / PRIOR_HOSTS),
        ]
    return lookup_all(urls, lookups).select(*urls.columns, bin_features(features))


def _lexical_features() -> list[Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    lengths = [length(text) for text in (url, host, path, query)]
    depths = [count_matches(host, r"[^.]+"), count_matches(path, "[^/]+")]
    digit_ratios = [
        count_matches(text, "[0-9]") / greatest(length(text), lit(1))
        for text in (url, host)
    ]
    param_count = count_matches(query, "[^&;]+")
    hyphen_count = count_matches(host, "-")
    return [
        *lengths,
        *depths,
        *digit_ratios,
        evaluate_once(url, _char_entropy),
        evaluate_once(host, _char_entropy),
        param_count,
        hyphen_count,
    ]


def _char_entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - evaluate_once(probability, lambda p: p * log2(p))

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )
