from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import explode, lit

from tallyhouse.plans.kpis.audience import dau
from tallyhouse.plans.kpis.stored import refresh_kpi_history
from tallyhouse.plans.marts import refresh
from tallyhouse.plans.marts.reconcile import reconcile_daily_mart
from tallyhouse.schemas import DATE, LONG, columns
from tallyhouse.session import setting
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import CatalogTable, ensure_namespace
from tests.building import change, todo, user, write_partitioned_by_month, write_source
from tests.comparing import (
    assert_matches_definition,
    assert_tables_equal,
    to_sorted_rows,
)
from tests.stopping import stopped_at


@pytest.fixture
def warehouse(target) -> dict:
    return {
        "namespace": f"test_{uuid4().hex}",
        "location": f"{target}/the team's marts",
    }


@pytest.fixture
def four_days(tmp_path) -> str:
    """Write one todo per day for January 1-4. The change feed deletes the first two and inserts one each on the 3rd and 4th."""
    return write_source(
        tmp_path / "source",
        app_users=[user(1)],
        app_todos=[todo(day, created_at=f"2024-01-0{day}") for day in (1, 2, 3, 4)],
        todo_changes=[
            change(1, "delete", {"id": 1}),
            change(2, "delete", {"id": 2}),
            change(3, "insert", todo(5, created_at="2024-01-03")),
            change(4, "insert", todo(6, created_at="2024-01-04")),
        ],
    )


def test_full_refresh_overwrites_all_previous_data(
    spark, awkward, four_days, warehouse
):
    refresh.refresh_warehouse(spark, awkward, **warehouse)
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        marts = refresh.refresh_warehouse(spark, four_days, **warehouse)
    assert_matches_definition(marts, "refresh_warehouse", four_days)


def test_replace_rows_overwrites_partitions_without_materializing(
    spark, warehouse, monkeypatch
):
    schema = columns(night=LONG, day=DATE)
    table = CatalogTable(
        spark, ensure_namespace(spark, **warehouse), "days", schema, "day"
    ).ensure()
    edge_case_days = [None, "0001-01-01", "2024-01-02", "9999-12-31"]
    monkeypatch.delattr(catalog, "materialize")
    for run_id, days in enumerate(
        [edge_case_days, edge_case_days, ["2024-01-02", "2024-01-03"], []]
    ):
        day = explode(lit(days).cast("array<date>"))
        df = spark.range(run_id, run_id + 1).select("id", day).toDF(*schema.names)
        table.replace_rows(df)
        assert_tables_equal(table.read(), df)
        assert spark.sql(f"SHOW PARTITIONS {table}").count() == len(days)
        assert len(
            list(Path(warehouse["location"]).glob("days/day=*/*.parquet"))
        ) == len(days)


def test_failed_step_blocks_downstream_step_and_rerun_completes_both(
    spark, small, warehouse
):
    with stopped_at(CatalogTable, "replace_rows"):
        refresh.refresh_warehouse(spark, small, **warehouse)
    assert not spark.catalog.tableExists(f"{warehouse['namespace']}.dim_user")
    with stopped_at(CatalogTable, "replace_rows", call=2):
        refresh.refresh_warehouse(spark, small, **warehouse)
    assert_matches_definition(
        refresh.refresh_warehouse(spark, small, **warehouse), "refresh_warehouse", small
    )


def test_unreadable_source_leaves_existing_marts_intact(spark, four_days, warehouse):
    refresh.refresh_warehouse(spark, four_days, **warehouse)
    Path(four_days, "app_todos.parquet", "broken.parquet").write_text(
        "Made unreadable for the test."
    )
    with pytest.raises(Exception, match="broken.parquet"):
        refresh.refresh_warehouse(spark, four_days, **warehouse)
    marts = (
        f"{warehouse['namespace']}.{name}"
        for name in (refresh.DAILY_TABLE, refresh.DIMENSION_TABLE)
    )
    assert [spark.table(mart).count() for mart in marts] == [4, 1]


def test_small_mart_is_partitioned_by_day(spark, four_days, warehouse):
    refresh.agg_daily_user_todo(spark, four_days, **warehouse)
    assert len(list(Path(warehouse["location"]).glob("*/date=*"))) == 4


def test_range_refresh_drops_emptied_partitions_and_keeps_stale_ones_outside_range(
    spark, four_days, warehouse
):
    refresh.agg_daily_user_todo(spark, four_days, **warehouse)
    out_of_range_files = sorted(
        Path(warehouse["location"]).glob("*/date=2024-01-0[14]/*.parquet")
    )
    assert len(out_of_range_files) == 2
    for _ in range(2):
        date_range = {"first_day": date(2024, 1, 2), "last_day": date(2024, 1, 3)}
        mart = refresh.refresh_date_range(spark, four_days, **date_range, **warehouse)
        assert to_sorted_rows(mart.selectExpr("day(date)", "todo_count")) == [
            (1, 1),
            (3, 2),
            (4, 1),
        ]
        # Simulate a new Spark application, which starts with an empty catalog.
        spark.sql(f"DROP TABLE {warehouse['namespace']}.agg_daily_user_todo")
    assert all(file.exists() for file in out_of_range_files)


def test_rejects_invalid_arguments(spark, small):
    with pytest.raises(ValueError, match="not a namespace"):
        refresh.refresh_warehouse(spark, small, "marts; DROP TABLE x")
    with pytest.raises(ValueError, match="is empty"):
        refresh.refresh_date_range(
            spark, small, first_day=date(2024, 1, 2), last_day=date(2024, 1, 1)
        )


def corrupt_files(directory: str, pattern: str) -> None:
    files = list(Path(directory).glob(pattern))
    assert files
    for file in files:
        file.write_text(
            "Made unreadable for the test: a job that opens this file fails."
        )


def test_range_refresh_prunes_month_partitions_outside_range(
    spark, four_days, warehouse, tmp_path
):
    write_source(four_days, app_todos=[todo(9, created_at="2023-06-01")])
    source = write_partitioned_by_month(spark, four_days, tmp_path / "months")
    refresh.refresh_warehouse(spark, source, **warehouse)
    corrupt_files(source, "app_todos.parquet/created_month=2023-*/*.parquet")
    mart = refresh.refresh_date_range(
        spark,
        source,
        first_day=date(2024, 1, 1),
        last_day=date(2024, 1, 3),
        **warehouse,
    )
    assert to_sorted_rows(
        mart.selectExpr("month(date)", "day(date)", "todo_count")
    ) == [(1, 3, 2), (1, 4, 1), (6, 1, 1)]


def test_mart_with_incompatible_partitioning_is_rejected_and_left_intact(
    spark, four_days, warehouse
):
    mart_path = f"{warehouse['location']}/{refresh.DAILY_TABLE}"
    spark.range(3).write.parquet(mart_path)
    with pytest.raises(ValueError, match="partitioned by"):
        refresh.refresh_warehouse(spark, four_days, **warehouse)
    assert spark.read.parquet(mart_path).count() == 3


def test_dau_reads_one_partition_of_the_mart(spark, four_days, warehouse):
    refresh.agg_daily_user_todo(spark, four_days, **warehouse)
    corrupt_files(warehouse["location"], "*/date=2024-01-0[124]/*.parquet")
    mart = f"{warehouse['namespace']}.{refresh.DAILY_TABLE}"
    assert to_sorted_rows(dau(spark, {}, today=date(2024, 1, 4), mart=mart)) == [
        (date(2024, 1, 3), 1)
    ]


def test_kpi_history_backfills_incrementally_from_existing_mart(
    spark, four_days, warehouse
):
    def date_range(first: int, last: int) -> dict:
        return {"first_day": date(2024, 1, first), "last_day": date(2024, 1, last)}

    write_source(four_days, app_lists=[])
    expected = to_sorted_rows(refresh_kpi_history(spark, four_days, **date_range(1, 9)))
    assert (
        len(expected) == 9
        and to_sorted_rows(
            refresh_kpi_history(spark, four_days, **date_range(4, 9), **warehouse)
        )
        == expected[3:]
    )
    corrupt_files(four_days, "app_todos.parquet/*")
    assert (
        to_sorted_rows(
            refresh_kpi_history(
                spark, four_days, refresh_mart=False, **date_range(1, 5), **warehouse
            )
        )
        == expected
    )


def test_reconciliation_reads_stored_counts_from_mart(spark, four_days, warehouse):
    stored_rows = to_sorted_rows(
        refresh.agg_daily_user_todo(spark, four_days, corrected=True, **warehouse)
    )
    write_source(
        four_days, app_todos=[todo(9, created_at="2024-01-09", is_finished=True)]
    )
    mart = f"{warehouse['namespace']}.{refresh.CORRECTED_TABLE}"
    assert [
        (day.day, *rest)
        for _, day, *rest in to_sorted_rows(
            reconcile_daily_mart(spark, four_days, mart=mart)
        )
    ] == [
        (1, "surplus", -1, -1, 0),
        (2, "surplus", -1, -1, 0),
        (3, "stale", 1, 0, 0),
        (4, "stale", 1, 0, 0),
        (9, "missing", 1, 1, 1),
    ]
    assert spark.table(mart).count() == len(stored_rows)
