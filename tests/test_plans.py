"""Verify that the physical plans of the main jobs scale to large tables."""

import re

import pytest
from tallyhouse.jobs import JOBS
from tallyhouse.sources.tables import read_table
from tests.building import todo, write_partitioned_by_month, write_source

QUERY_MODULES = re.compile(r"plans\.(kpis|engagement|audits|marts\.tables)")
QUERY_JOBS = [
    name for name, job in JOBS.items() if QUERY_MODULES.search(job.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


@pytest.mark.parametrize("name", QUERY_JOBS)
def test_queries_avoid_cross_joins_and_python_udfs(spark, small, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas|Arrow",
        plan_of(JOBS[name](spark, small)),
    )


@pytest.mark.parametrize(
    "name", ["dau", "mau", "stickiness", "active_users_series", "tasks_by_name_series"]
)
def test_recent_kpis_prune_old_month_partitions(spark, tmp_path, plan_of, name):
    source = write_partitioned_by_month(
        spark, write_source(tmp_path / "flat", app_todos=[todo(1)]), tmp_path / "months"
    )
    (partition_filters,) = re.findall(
        "PartitionFilters: (.*)", plan_of(JOBS[name](spark, source))
    )
    assert re.search(r"created_month#\d+ >= 2024-0[12]-01", partition_filters)


@pytest.mark.parametrize("name", ["churned_users", "returned_users"])
def test_churned_and_returned_users_use_one_scan_and_one_shuffle(
    spark, small, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small))
    assert [
        count_operators(operator, plan) for operator in ("Scan", "Exchange", "Sort")
    ] == [1, 1, 0]
