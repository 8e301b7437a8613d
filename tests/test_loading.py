from pathlib import Path

import pytest

from tallyhouse.plans.loading.staged import load_app_tables, load_with_quarantine
from tallyhouse.schemas import ENTITIES
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.tables import read_table
from tests.building import (
    read_rows,
    staged,
    todo,
    todo_list,
    user,
    write_partitioned_by_month,
    write_source,
)
from tests.comparing import to_sorted_rows
from tests.stopping import stopped_at


@pytest.fixture
def source(tmp_path) -> str:
    """Batch 1 is valid, batch 2 has a user whose email already exists, and batch 3 references a list from batch 1."""
    return write_source(
        tmp_path / "source",
        app_users=[user(1)],
        app_lists=[todo_list(1)],
        app_todos=[todo(1)],
        staged_users=[
            staged(1, 1, user(2)),
            staged(2, 2, user(3, email="user1@example.org")),
        ],
        staged_lists=[staged(1, 1, todo_list(2, 2)), staged(2, 2, todo_list(3, 3))],
        staged_todos=[
            staged(1, 1, todo(2, 2, 2)),
            staged(2, 2, todo(3, 1, 3)),
            staged(3, 3, todo(4, 1, 2)),
        ],
    )


def read_stored_ids(target: str) -> list[list[int]]:
    return [
        sorted(row["id"] for row in read_rows(target, entity.table))
        for entity in ENTITIES
    ]


def test_load_appends_only_valid_batches_and_is_idempotent(spark, source, target):
    for _ in range(2):
        report = to_sorted_rows(load_app_tables(spark, source, target))
        assert report == [
            (1, 1, 1, 1, 0, True),
            (2, 1, 1, 1, 1, False),
            (3, 0, 0, 1, 1, False),
        ]
        assert read_stored_ids(target) == [[1, 2], [1, 2], [1, 2]]
    for entity in ENTITIES:
        assert (
            spark.read.parquet(f"{target}/{entity.table}.parquet").schema
            == entity.schema
        )


def test_quarantine_cascades_to_child_rows(spark, source, target):
    for _ in range(2):
        load_with_quarantine(spark, source, target)
        assert read_stored_ids(target) == [[1, 2], [1, 2], [1, 2, 4]]
        rejected = [
            to_sorted_rows(
                read_table(spark, target, entity.quarantine_table)["id", "outcome"]
            )
            for entity in ENTITIES
        ]
        assert rejected == [[(3, "duplicate")], [(3, "no_parent")], [(3, "no_parent")]]


@pytest.mark.parametrize("move", [1, 3, 6, 8, 9, 11])
def test_interrupted_load_recovers_without_duplicates(spark, source, target, move):
    with stopped_at(FileSystem, "move", move):
        load_app_tables(spark, source, target)
    if Path(target, "app_todos.parquet").exists():
        users, lists, todos = read_stored_ids(target)
        assert len(users) >= len(lists) >= len(todos)
    assert load_app_tables(spark, source, target).filter("loaded").count() == 1
    assert read_stored_ids(target) == [[1, 2], [1, 2], [1, 2]]


def test_load_is_validated_against_previously_loaded_rows(
    spark, source, target, tmp_path
):
    load_app_tables(spark, source, target)
    next_source = write_source(
        tmp_path / "later",
        staged_users=[staged(1, 1, user(2))],
        staged_lists=[],
        staged_todos=[staged(1, 2, todo(4, 1, 2))],
    )
    assert to_sorted_rows(
        load_app_tables(spark, next_source, target).select("batch_id", "loaded")
    ) == [(1, False), (2, True)]
    assert read_stored_ids(target) == [[1, 2], [1, 2], [1, 2, 4]]


@pytest.mark.parametrize("load", [load_app_tables, load_with_quarantine])
def test_corrected_upload_is_loaded_once_into_month_partitions(spark, tmp_path, load):
    def write_upload(name: str, **timestamps) -> str:
        rows = [staged(1, 1, todo(2, **timestamps))]
        return write_source(
            tmp_path / name, staged_users=[], staged_lists=[], staged_todos=rows
        )

    app_source = write_source(
        tmp_path / "app",
        app_users=[user(1)],
        app_lists=[todo_list(1)],
        app_todos=[todo(1)],
    )
    target = write_partitioned_by_month(spark, app_source, tmp_path / "months")
    load(
        spark,
        write_upload("slipped", created_at=None, finished_at="2024-02-03"),
        target,
    )
    corrected_source = write_upload(
        "corrected", created_at="2024-02-03", finished_at=None
    )
    for _ in range(2):
        load(spark, corrected_source, target)
        months = {
            row["id"]: row["created_month"] for row in read_rows(target, "app_todos")
        }
        assert read_stored_ids(target)[2] == [1, 2] and months == {
            1: "2024-01-01",
            2: "2024-02-01",
        }
