import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.operators import graphs
from tallyhouse.operators.constraints import ConstraintError, validate_constraints
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.skew import lookup, semi_join
from tallyhouse.schemas import ENTITIES
from tallyhouse.session import setting
from tallyhouse.sources.tables import read_table
from tests.building import todo, todo_list, user, write_source
from tests.comparing import assert_tables_equal, to_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Return 90,000 skewed rows: a third have key 7 and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 5000)
    return spark.range(90_000).select(
        "id", key.alias("key"), (F.hash("id") % 1000).alias("value")
    )


@pytest.fixture
def fixed_tasks(spark):
    """Use 16 shuffle partitions and disable AQE and automatic broadcast joins so Spark cannot mitigate skew itself."""
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "16"
    ):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_and_distributes_hot_keys(
    spark, lopsided, fixed_tasks, how
):
    parents = spark.range(4000).select(
        col("id").alias("key"), (-col("id")).alias("parent")
    )
    salted_df = lookup(lopsided, parents, ["key"], how)
    plain_df = lopsided.join(parents, "key", how)
    assert_tables_equal(salted_df, plain_df)
    assert largest_task_share(salted_df) < 0.15 < 1 / 3 < largest_task_share(plain_df)


def test_lookup_joins_small_input_to_large_parent_table(spark):
    parents = spark.range(3_000_000).select(
        col("id").alias("key"), (-col("id")).alias("parent")
    )
    df = spark.range(-1, 2).select(col("id").alias("key"))
    assert to_sorted_rows(lookup(df.union(df), parents, ["key"])) == sorted(
        2 * [(-1, None), (0, 0), (1, -1)]
    )


def test_lookup_rejects_mismatched_join_key_types(spark, lopsided):
    with pytest.raises(TypeError, match="same types"):
        lookup(
            lopsided, spark.range(9).select(col("id").cast("int").alias("key")), ["key"]
        )


def test_semi_join_is_null_safe(spark, lopsided, fixed_tasks):
    assert (
        semi_join(lopsided, spark.createDataFrame([(None,)], "key bigint")).count()
        == 30_000
    )


@pytest.mark.parametrize("bin_width", [0.5, 37, 10**6])
def test_exact_quantiles_are_independent_of_bin_width(lopsided, bin_width):
    df = lopsided.dropna()
    quantiles = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    actual = to_sorted_rows(
        exact_quantiles(df, "key", "value", quantiles, bin_width).drop("mean")
    )
    expected = []
    for key, group in itertools.groupby(
        to_sorted_rows(df.select("key", "value")), key=lambda row: row[0]
    ):
        values = [value for _, value in group]
        expected.append(
            (
                key,
                len(values),
                *(values[-(-q * len(values) // 1) - 1] for q in quantiles.values()),
            )
        )
    assert actual == expected


def test_connected_components_finds_chain_and_star_across_small_partitions(
    spark, monkeypatch
):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 4000)
    chain = nodes[:2000]
    star = nodes[2000:3800]
    pairs = list(itertools.batched(nodes[3800:], 2))
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 50)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        actual = to_sorted_rows(
            graphs.connected_components(
                spark.createDataFrame(edges, "source bigint, target bigint")
            )
        )
    nodes_by_component = {}
    for node, component in actual:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_frequent_itemsets_match_brute_force_across_arrow_batches(spark):
    rng = random.Random(0)
    items = ["", *"abcdefghijk"]
    baskets = [
        items,
        *(rng.choices(items, range(1, 13), k=rng.randint(1, 6)) for _ in range(299)),
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3)
        for itemset in itertools.combinations(sorted(set(basket)), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = find_frequent_itemsets(
            spark.createDataFrame(rows, "basket bigint, item string"), 0.03
        ).collect()
    assert {tuple(row["items"]): row.baskets for row in actual} == {
        key: n for key, n in counts.items() if n >= 9
    }


def test_salted_join_loses_no_rows_on_task_retry(spark, lopsided, fixed_tasks):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    parents = spark.range(4000).select(col("id").alias("key"))
    flaky_df = lopsided.mapInArrow(fail_once, lopsided.schema)
    assert_tables_equal(
        lookup(flaky_df, parents, ["key"], "inner"), lopsided.join(parents, "key")
    )


@pytest.mark.parametrize(
    ("new", "fault"),
    [
        ({"app_users": [user(2, email=None)]}, "app_users lacks a value"),
        (
            {"app_users": [user(2, user_name="user1")]},
            "app_users.user_name is repeated or already stored",
        ),
        (
            {"app_lists": [todo_list(2, title="x" * 65)]},
            "app_lists lacks a value or has too long a text",
        ),
        ({"app_lists": [todo_list(2), todo_list(2)]}, "app_lists.id is repeated"),
        ({"app_todos": [todo(2, list_id=9)]}, "app_todos.list_id has no parent"),
    ],
)
def test_constraint_error_identifies_violated_constraint(spark, tmp_path, new, fault):
    paths = (
        write_source(
            tmp_path / "new", **{entity.table: [] for entity in ENTITIES} | new
        ),
        write_source(
            tmp_path / "stored",
            app_users=[user(1)],
            app_lists=[todo_list(1)],
            app_todos=[todo(1)],
        ),
    )
    with pytest.raises(ConstraintError, match=f"^{fault}[^;]*$"):
        validate_constraints(
            *(
                {entity: read_table(spark, path, entity.table) for entity in ENTITIES}
                for path in paths
            )
        )
