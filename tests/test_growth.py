"""Scalability tests: task count must grow with the data instead of task size, and joins must skip irrelevant rows."""

from functools import partial

import pytest

from tallyhouse import session
from tallyhouse.jobs import JOBS
from tallyhouse.operators import skew
from tallyhouse.plans.models import automation
from tallyhouse.plans.synthetic import lookalike
from tallyhouse.sources import store
from tests.building import change, todo, todo_list, user, write_source
from tests.comparing import assert_matches_definition, to_sorted_rows
from tests.sizing import max_stage_tasks, rows_given_to, count_rows_read

TODO_COUNT = 3000


def write_steady_source(source_dir) -> str:
    """Write users with three lists each. The last list is missing, and the change feed reassigns a few todos to user 1."""
    todos = [
        todo(todo_id, todo_id % 100, todo_id % 300, f"2024-01-{1 + todo_id % 7:02d}")
        for todo_id in range(TODO_COUNT)
    ]
    return write_source(
        source_dir,
        app_users=[user(user_id) for user_id in range(100)],
        app_lists=[todo_list(list_id, list_id % 100) for list_id in range(299)],
        app_todos=todos,
        todo_changes=[change(todo_id, "update", todo(todo_id)) for todo_id in range(5)],
        **dict.fromkeys(["staged_users", "staged_lists", "staged_todos"], []),
    )


def test_multi_page_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS number", "nullif(string(id % 3), '0') AS word"
    )
    keys = df.filter("number IS NULL OR number % 20 = 0")
    unmatched_df, candidate_df = skew.split_by_bloom_filter(df, keys)
    assert to_sorted_rows(unmatched_df.union(candidate_df)) == to_sorted_rows(df)
    assert candidate_df.count() < 10_000
    assert to_sorted_rows(skew.semi_join(df, keys)) == to_sorted_rows(keys)


def test_refresh_scans_stored_todos_once(
    spark, tmp_path, target, as_if_large, monkeypatch
):
    monkeypatch.setattr(store, "LARGE_FILE_ROWS", 100)
    source = write_source(
        tmp_path,
        app_users=[user(1)],
        app_todos=list(map(todo, range(TODO_COUNT))),
        todo_changes=[],
    )
    refresh = partial(JOBS["refresh_from_changes"], spark, source, target, stops=())
    assert 0 < count_rows_read(spark, refresh) < 3.5 * TODO_COUNT
    write_source(
        source, todo_changes=[change(1, "update", todo(7, created_at="2024-01-05"))]
    )
    assert TODO_COUNT <= count_rows_read(spark, refresh) < 1.5 * TODO_COUNT
    assert_matches_definition(
        store.Store(spark, target).read("daily"), "refresh_from_changes", source
    )


def test_initial_merge_scans_snapshot_twice_and_stored_todos_once(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(store, "LARGE_FILE_ROWS", 100)
    source = write_steady_source(tmp_path)
    assert (
        TODO_COUNT
        <= count_rows_read(spark, lambda: JOBS["merge_todo_changes"](spark, source))
        < 3.5 * TODO_COUNT
    )


@pytest.mark.parametrize(("id_step", "shuffles"), [(1, 0), (2**17, 1)])
def test_merge_preserves_null_and_duplicate_ids_and_shuffles_only_unclustered_snapshot(
    spark, tmp_path, as_if_large, monkeypatch, id_step, shuffles
):
    monkeypatch.setattr(store, "LARGE_FILE_ROWS", 50)
    unchanged_ids = [3, 3, *(i * id_step for i in range(4, 200)), None]
    update = change(2, "update", todo(1, list_id=None))
    changes = [
        update,
        update,
        change(1, "delete", {"id": 1}),
        change(3, "delete", {"id": 2}),
    ]
    todos = [todo(todo_id) for todo_id in [1, 1, 2, 2, *unchanged_ids]]
    source = write_source(tmp_path, app_todos=todos, todo_changes=changes)
    with rows_given_to(
        type(spark.range(0)), "repartitionByRange"
    ) as shuffle_row_counts:
        merged_df = JOBS["merge_todo_changes"](spark, source)
    assert to_sorted_rows(merged_df.select("id", "list_id")) == [
        (1, None),
        *((todo_id, 1) for todo_id in unchanged_ids),
    ]
    assert shuffle_row_counts.count(len(todos)) == shuffles


def test_automation_detection_task_count_scales_with_todo_count(spark, tmp_path):
    source = write_steady_source(tmp_path)
    assert (
        max_stage_tasks(
            spark,
            lambda: JOBS["detect_automated_accounts"](spark, source).collect(),
            200,
        )
        >= TODO_COUNT / 200
    )


def test_kpi_report_without_automated_task_count_scales_with_todo_count(
    spark, tmp_path
):
    source = write_steady_source(tmp_path)
    assert (
        max_stage_tasks(
            spark,
            lambda: JOBS["kpi_report_without_automated"](spark, source).collect(),
            200,
        )
        >= TODO_COUNT / 200
    )


def test_higher_fan_out_reduces_partition_coalescing(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_SMALL_TASK", 20_000)
    monkeypatch.setattr(session, "SMALL_SHUFFLE_PARTITION", 2**18)

    def count_partitions(fan_out: int) -> int:
        with (
            session.setting(
                spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
            ),
            session.setting(
                spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
            ),
            session.small_tasks(spark, 200_000, fan_out),
        ):
            return (
                spark.range(0, 200_000, numPartitions=1)
                .repartition("id")
                .rdd.getNumPartitions()
            )

    assert count_partitions(3) >= 2 * count_partitions(1)


def test_kpi_report_without_automated_task_count_scales_after_scoring(
    spark, tmp_path, monkeypatch
):
    scores = spark.range(0, 100, numPartitions=1).selectExpr(
        "id AS user_id", "id = 0 AS is_automated"
    )
    monkeypatch.setattr(
        automation, "detect_automated_accounts", lambda *_, **__: scores
    )
    source = write_steady_source(tmp_path)

    def run_report() -> None:
        (kpis,) = JOBS["kpi_report_without_automated"](spark, source).collect()
        assert (kpis.churned, kpis.avg_todos) == (99, TODO_COUNT / 100)

    assert max_stage_tasks(spark, run_report, 100) >= TODO_COUNT / 100


def test_lookalike_dataset_joins_shared_lists_only_for_non_owners(spark, tmp_path):
    with rows_given_to(lookalike, "lookup") as join_row_counts:
        generated_df = JOBS["generate_lookalike_dataset"](
            spark, write_steady_source(tmp_path)
        )
    assert (
        generated_df.filter("entity = 'todo' AND list_id IS NOT NULL").count()
        > 0.9 * TODO_COUNT
    )
    assert join_row_counts == [0]


def test_foreign_key_audit_joins_only_broken_references(spark, tmp_path, as_if_large):
    source = write_steady_source(tmp_path)
    with rows_given_to(skew, "lookup") as join_row_counts:
        orphans = JOBS["audit_foreign_key"](spark, source)
    assert_matches_definition(orphans, "audit_foreign_key", source)
    assert 0 < max(join_row_counts) < TODO_COUNT / 10


def test_reconciliation_task_count_scales_with_todo_count(spark, tmp_path):
    source = write_steady_source(tmp_path)

    def reconcile() -> None:
        assert_matches_definition(
            JOBS["reconcile_daily_mart"](spark, source), "reconcile_daily_mart", source
        )

    assert max_stage_tasks(spark, reconcile, 100) >= TODO_COUNT / 100
