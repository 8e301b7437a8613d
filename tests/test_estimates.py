"""Verify that the approximate jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, length, lit, when

from tallyhouse.plans.engagement.sketches import (
    LG_NOMINAL_ENTRIES,
    approx_active_users,
    build_daily_sketches,
    estimate_active_users,
)
from tallyhouse.plans.tasks.durations import approx_time_to_finish
from tallyhouse.plans.tasks.names import approx_frequent_tasks
from tallyhouse.sources.tables import read_table
from tests.building import read_rows, todo, write_source
from tests.comparing import to_sorted_rows


@pytest.fixture(params=["medium", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_user_counts_are_exact_at_low_cardinality(spark, source):
    users_by_day = defaultdict(set)
    for todo in read_rows(source, "app_todos"):
        users_by_day[todo["created_at"].date()].add(todo["creator_id"])
    estimates = to_sorted_rows(approx_active_users(spark, source))
    assert len(estimates) == 1096
    for day, *counts in estimates:
        exact = [
            set().union(*(users_by_day[day - timedelta(lag)] for lag in range(window)))
            for window in (1, 30, 90)
        ]
        assert counts == [len(users) for users in exact]


def test_incremental_run_rebuilds_recent_sketches_and_reuses_stored_ones(
    spark, target, tmp_path
):
    initial_todos = [
        todo(1, 1, created_at="2024-02-10"),
        todo(2, 2, created_at="2024-02-28"),
    ]
    approx_active_users(
        spark,
        write_source(tmp_path / "first", app_todos=initial_todos),
        target,
        refresh_days=2,
    )
    next_source = write_source(
        tmp_path / "later", app_todos=[todo(3, 3, created_at="2024-02-29")]
    )
    estimates = to_sorted_rows(
        approx_active_users(
            spark, next_source, target, first_day=date(2024, 2, 28), refresh_days=2
        )
    )
    assert estimates == [(date(2024, 2, 28), 0, 1, 1), (date(2024, 2, 29), 1, 2, 2)]


def test_high_cardinality_estimates_use_bounded_sketches_and_ignore_order_and_duplicates(
    spark,
):
    first_day = date(2024, 1, 1)
    last_day = date(2024, 1, 10)
    day = date_add(lit(first_day), (col("id") / 100_000).cast("int"))
    todos = spark.range(1_000_000).select(
        (col("id") % 350_000).alias("creator_id"), day.alias("created_at")
    )
    sketches = build_daily_sketches(todos)
    assert (
        sketches.agg(F.max(length("sketch"))).first()[0]
        <= 8 * 2**LG_NOMINAL_ENTRIES + 32
    )
    estimates = to_sorted_rows(estimate_active_users(sketches, first_day, last_day))
    for day, *counts in estimates:
        cumulative_users = min(100_000 * day.day, 350_000)
        assert counts == pytest.approx(
            [100_000, cumulative_users, cumulative_users], rel=0.05
        )
    rebuilt_sketches = build_daily_sketches(
        todos.union(todos.filter("creator_id < 999")).repartition(3)
    )
    assert (
        to_sorted_rows(estimate_active_users(rebuilt_sketches, first_day, last_day))
        == estimates
    )


def test_percentiles_are_within_their_rank_error(spark, source):
    hours = defaultdict(list)
    for todo in read_rows(source, "app_todos"):
        created_at = todo["created_at"]
        finished_at = todo["finished_at"]
        if todo["is_finished"] and finished_at and finished_at >= created_at:
            hours[created_at.date().replace(day=1)].append(
                (finished_at - created_at).total_seconds() / 3600
            )
    result = to_sorted_rows(approx_time_to_finish(spark, source))
    assert {month: count for month, count, *_ in result} == {
        month: len(values) for month, values in hours.items()
    }
    for month, count, *percentiles in result:
        sorted_hours = sorted(hours[month])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            low = max(1, math.floor((quantile - 0.005) * count))
            high = min(count, math.ceil((quantile + 0.005) * count))
            assert sorted_hours[low - 1] <= value <= sorted_hours[high - 1]


def assert_frequency_estimates(estimates: dict[str, int], exact: Counter) -> None:
    total = exact.total()
    assert {
        name for name, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert (
            exact[name] >= 0.004 * total
            and abs(estimate - exact[name]) <= 0.001 * total
        )


def test_frequent_task_counts_are_within_error_bounds(spark, source):
    exact = Counter(todo["description"] for todo in read_rows(source, "app_todos"))
    assert_frequency_estimates(
        dict(to_sorted_rows(approx_frequent_tasks(spark, source))), exact
    )


def test_frequent_tasks_are_found_when_long_tail_exceeds_sketch_capacity(spark, empty):
    bucket = col("id") % 1000
    name = (
        when(bucket < 5, "just enough")
        .when(bucket < 8, "too rare")
        .when(bucket < 340, "")
        .otherwise(F.hex("id"))
    )
    names = spark.range(600_000, numPartitions=6).select(name.alias("description"))
    todos = read_table(spark, empty, "app_todos").unionByName(
        names, allowMissingColumns=True
    )
    estimates = dict(to_sorted_rows(approx_frequent_tasks(spark, {"app_todos": todos})))
    assert_frequency_estimates(
        estimates, Counter(names.toArrow()["description"].to_pylist())
    )
