import random
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.changes.todos import merge_todo_changes, refresh_from_changes
from tallyhouse.plans.changes.users import merge_user_history
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.store import Store
from tests.building import change, read_rows, todo, user, write_source
from tests.comparing import assert_matches_definition, to_sorted_rows
from tests.stopping import stopped_at


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("merge_todo_changes", "todo_changes"),
        ("refresh_from_changes", "todo_changes"),
        ("merge_user_history", "user_changes"),
    ],
)
def test_merge_handles_out_of_order_batches_failure_and_replay(
    spark, awkward, target, tmp_path, name, feed
):
    changes = read_rows(awkward, feed)
    random.Random(0).shuffle(changes)
    changes[0]["arrived_at"] = datetime(2999, 1, 1)
    snapshot = {
        table: read_rows(awkward, table) for table in ("app_users", "app_todos")
    }
    batches = [
        write_source(tmp_path / str(i), **snapshot, **{feed: changes[i::3]})
        for i in range(3)
    ]
    JOBS[name](spark, batches[0], target)
    with stopped_at(FileSystem, "create_json"):
        JOBS[name](spark, batches[1], target)
    for batch in reversed(batches):
        merged_df = JOBS[name](spark, batch, target)
    assert_matches_definition(merged_df, name, awkward)


def test_stale_update_does_not_restore_deleted_row(spark, target, tmp_path):
    first_batch = write_source(
        tmp_path / "first",
        app_todos=[todo(1)],
        todo_changes=[change(2, "delete", {"id": 1})],
    )
    second_batch = write_source(
        tmp_path / "second", todo_changes=[change(1, "update", todo(1))]
    )
    merge_todo_changes(spark, first_batch, target)
    assert merge_todo_changes(spark, second_batch, target).isEmpty()


def test_late_change_turns_login_only_update_into_new_version(spark, target, tmp_path):
    source = write_source(
        tmp_path, app_users=[user(1)], user_changes=[change(2, "update", user(1))]
    )
    assert merge_user_history(spark, source, target).count() == 1
    write_source(
        source, user_changes=[change(1, "update", user(1, user_name="renamed"))]
    )
    history_df = merge_user_history(spark, source, target).select(
        "version", "user_name"
    )
    assert to_sorted_rows(history_df) == [(1, "user1"), (2, "renamed"), (3, "user1")]


def test_incremental_mart_refresh_recovers_from_failures(
    spark, awkward, target, tmp_path
):
    source = write_source(
        tmp_path,
        **{name: read_rows(awkward, name) for name in ("app_users", "app_todos")},
    )
    changes = read_rows(awkward, "todo_changes")
    for batch in (changes[:200], changes[200:]):
        write_source(source, todo_changes=batch)
        with stopped_at(FileSystem, "create_json"):
            refresh_from_changes(spark, source, target, stops=())
        assert_matches_definition(
            refresh_from_changes(spark, source, target, stops=()),
            "refresh_from_changes",
            source,
        )
        assert Store(spark, target).progress == {
            "applied_up_to": str(batch[-1]["arrived_at"])
        }
    assert_matches_definition(
        refresh_from_changes(spark, source, target), "refresh_from_changes", source
    )


def test_refresh_reads_and_writes_only_affected_partitions(spark, target, tmp_path):
    todos = [todo(day, created_at=f"2024-01-{day:02d}") for day in range(1, 21)]
    source = write_source(
        tmp_path, app_users=[user(1)], app_todos=todos, todo_changes=[]
    )
    files_before = set(refresh_from_changes(spark, source, target).inputFiles())
    write_source(
        source, todo_changes=[change(1, "update", todo(3, created_at="2024-01-05"))]
    )
    unaffected_files = {
        file: file.read_bytes()
        for file in Path(target).glob("*/*/part=2024-01-1?/*.parquet")
    }
    assert len(unaffected_files) == 20
    for file in unaffected_files:
        file.write_text("Made unreadable for the test.")
    refresh_from_changes(spark, source, target)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    mart_df = Store(spark, target).read("daily")
    assert mart_df.count() == 19
    assert len(files_before & set(mart_df.inputFiles())) == 18
    rewritten_df = spark.read.parquet(*(set(mart_df.inputFiles()) - files_before))
    assert [
        date.day for (date,) in to_sorted_rows(rewritten_df.select("date").distinct())
    ] == [5]
