import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from tallyhouse.sources.store import Store
from tallyhouse.streaming.closed_days import stream_closed_task_days
from tallyhouse.streaming.engagement import stream_user_lifecycle
from tallyhouse.streaming.loading import stream_load_todos
from tallyhouse.streaming.runner import MicroBatchConfig
from tallyhouse.streaming.sessions import stream_user_sessions
from tests.building import change, staged, todo, todo_list, user, write_source
from tests.comparing import assert_matches_definition, to_sorted_rows

# Job name -> (streaming tables, static tables, whether rows may arrive out of order).
STREAMS = {
    "stream_daily_user_todo": (["app_todos"], ["app_users"], True),
    "stream_dim_user": (["todo_changes"], ["app_todos"], True),
    "stream_active_users": (["app_todos"], [], True),
    "stream_user_lifecycle": (["app_todos"], [], True),
    "stream_new_user_4oo7": (["user_changes", "todo_changes"], [], True),
    "stream_user_sessions": (["app_todos"], [], True),
    "stream_closed_task_days": (["todo_changes"], [], False),
    "stream_load_todos": (
        ["staged_todos"],
        ["app_users", "app_lists", "app_todos"],
        False,
    ),
}
ONE_FILE_PER_BATCH = MicroBatchConfig(files_per_batch=1)


def test_processes_file_with_old_modification_time(spark, target, tmp_path):
    source = write_source(tmp_path, app_todos=[todo(1, 1)])
    stream_user_lifecycle(spark, source, target)
    write_source(source, app_todos=[todo(2, 2)])
    os.utime(max(tmp_path.glob("app_todos.parquet/*")), (10**9, 10**9))
    assert_matches_definition(
        stream_user_lifecycle(spark, source, target), "stream_user_lifecycle", source
    )


def test_late_todo_merges_two_sessions(spark, target, tmp_path):
    timestamps = ["2024-01-01 23:30", "2024-01-02 00:30", "2024-01-02 01:00:00.000001"]
    source = write_source(
        tmp_path,
        app_todos=[todo(id, created_at=ts) for id, ts in enumerate(timestamps)],
    )
    assert stream_user_sessions(spark, source, target).count() == 3
    write_source(source, app_todos=[todo(9, list_id=2, created_at="2024-01-02 00:00")])
    assert [
        row[3:] for row in to_sorted_rows(stream_user_sessions(spark, source, target))
    ] == [(3, 2), (1, 1)]


def test_sessions_merge_across_month_boundary_without_reading_other_partitions(
    spark, target, tmp_path
):
    timestamps = [
        "2023-06-15 12:00",
        "2024-01-31 23:10",
        "2024-02-01 00:05",
        "2024-02-29 23:50",
    ]
    source = write_source(
        tmp_path,
        app_todos=[todo(id, created_at=ts) for id, ts in enumerate(timestamps)],
    )
    stream_user_sessions(spark, source, target)
    (june_file,) = Path(target).glob("sessions/*/part=2023-06-01/*.parquet")
    original_bytes = june_file.read_bytes()
    june_file.write_text(
        "Made unreadable for the test: a job that opens this file fails."
    )
    late_timestamps = ["2023-01-05 08:00", "2024-01-31 23:38", "2024-03-01 00:10"]
    write_source(
        source,
        app_todos=[
            todo(id, created_at=ts) for id, ts in enumerate(late_timestamps, start=10)
        ],
    )
    stream_user_sessions(spark, source, target)
    june_file.write_bytes(original_bytes)
    assert_matches_definition(
        Store(spark, target).read("sessions"), "stream_user_sessions", source
    )


def test_late_todo_retracts_churn_and_elapsed_time_triggers_churn(
    spark, target, tmp_path
):
    def get_events(today: date) -> list[str]:
        return [
            event
            for *_, event in to_sorted_rows(
                stream_user_lifecycle(spark, source, target, today=today)
            )
        ]

    source = write_source(
        tmp_path,
        app_todos=[todo(1, created_at="2024-01-01"), todo(2, created_at="2024-02-01")],
    )
    assert get_events(date(2024, 2, 1)) == ["started", "churned"]
    assert get_events(date(2024, 3, 2)) == ["started", "churned", "returned"]
    write_source(source, app_todos=[todo(3, created_at="2024-01-02")])
    assert get_events(date(2024, 3, 2)) == ["started"]
    assert get_events(date(2024, 3, 3)) == ["started", "churned"]


def test_closed_day_is_immutable_and_late_rows_are_recorded_once(
    spark, target, tmp_path
):
    def make_insert(change_id: int, arrived_at: str) -> dict:
        return change(
            change_id,
            "insert",
            todo(change_id, created_at="2024-03-01 12:00"),
            arrived_at,
        )

    on_time_row = make_insert(1, "2024-03-02 23:59:59.999999")
    late_row = make_insert(2, "2024-03-03 00:00")
    source = write_source(tmp_path, todo_changes=[on_time_row])
    assert stream_closed_task_days(spark, source, target).isEmpty()
    for batch in (
        [late_row],
        [on_time_row, late_row, make_insert(3, "2024-03-01 12:00")],
    ):
        write_source(source, todo_changes=batch)
        assert to_sorted_rows(stream_closed_task_days(spark, source, target)) == [
            (date(2024, 3, 1), "plan", 1)
        ]
    assert to_sorted_rows(Store(spark, target).read("late").select("change_id")) == [
        (2,),
        (3,),
    ]


def test_id_quarantined_in_earlier_batch_counts_as_duplicate(spark, target, tmp_path):
    source = write_source(
        tmp_path, app_users=[user(1)], app_lists=[todo_list(1)], app_todos=[]
    )
    write_source(
        source, staged_todos=[staged(1, 1, todo(1, list_id=9)), staged(2, 1, todo(2))]
    )
    write_source(source, staged_todos=[staged(3, 1, todo(1))])
    stream_load_todos(spark, source, target, pace=ONE_FILE_PER_BATCH)
    store = Store(spark, target)
    assert to_sorted_rows(store.read("todos").select("id")) == [(2,)]
    assert to_sorted_rows(store.read("quarantine").select("row_no", "outcome")) == [
        (1, "no_parent"),
        (3, "duplicate"),
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, target, tmp_path):
    source = write_source(tmp_path, app_todos=[todo(1, 1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_user_lifecycle,
            spark,
            source,
            target,
            pace=MicroBatchConfig(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_source(tmp_path / "next", app_todos=[todo(2, 2)])
            (new_file,) = (tmp_path / "next").glob("*/*")
            new_file.rename(tmp_path / "app_todos.parquet" / "next.parquet")
            # Wait twice: the first call may return after a trigger that listed files just before the new one arrived.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert to_sorted_rows(
        future.result().filter("event = 'started'").select("user_id")
    ) == [(1,), (2,)]
