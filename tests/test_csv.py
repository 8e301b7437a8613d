"""Tests for CSV ingestion and export. All users and passwords are synthetic."""

import csv
import hashlib
import itertools
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse.plans.exchange.csv_files import (
    csv_list_ingest,
    csv_todo_export,
    csv_user_ingest,
)
from tallyhouse.schemas import TODO
from tallyhouse.session import setting
from tallyhouse.sources.csv import read_lines
from tallyhouse.sources.tables import read_table
from tests.building import read_rows, todo, user, write_source
from tests.comparing import assert_tables_equal, to_sorted_rows

USER_HEADER = "id,name,email,password,registration_dt,last_login_dt,is_admin"


def to_line_records(lines) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "a.csv", "line": line}
        for line_id, line in enumerate(lines)
    ]


def read_quarantine_reasons(target: str, table: str) -> list[str]:
    return [
        row["reason"]
        for row in sorted(read_rows(target, table), key=lambda row: row["line_id"])
    ]


def test_export_round_trips_special_characters(spark, target, tmp_path):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "a", "\0", "\ufeff"]
    texts = [
        "".join(text)
        for length in range(5)
        for text in itertools.product(characters, repeat=length)
    ]
    texts += [None, "NULL", "x" * 100_000]
    timestamps = itertools.cycle(
        [
            "2023-03-12 02:30:00.000001",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31 23:59:59.999999",
        ]
    )
    todos = [
        todo(todo_id, created_at=next(timestamps), description=text)
        for todo_id, text in enumerate(texts)
    ]
    source = write_source(tmp_path / "source", app_todos=todos)
    assert_tables_equal(
        csv_todo_export(spark, source, target), read_table(spark, source, "app_todos")
    )


def test_export_overwrites_previous_output_with_standard_csv(
    spark, small, awkward, target
):
    csv_todo_export(spark, small, target)
    csv_todo_export(spark, awkward, target)
    descriptions = {}
    for file in Path(target).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file, strict=True)
        assert header == TODO.schema.names
        descriptions |= {int(row[0]): row[1] for row in rows}
    assert descriptions == {
        row["id"]: row["description"] for row in read_rows(awkward, "app_todos")
    }


def test_export_rejects_directory_with_unrelated_files(spark, small, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_todo_export(spark, small, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_invalid_user_lines_are_quarantined_with_reason_and_without_passwords(
    spark, target, tmp_path
):
    reason_by_line = {
        USER_HEADER: None,
        "": None,
        '1,"Ka ""K"", Lo",k@example.org,\\nsecret,957915595,5,True': None,
        '2,Ka "K" Lo,k@example.org,secret,1,2,True': "bad_quoting",
        "3,Ka Lo,k@example.org,secret,1,2": "wrong_field_count",
        '4,Ka Lo,"",secret,1,2,True': "empty_email",
        "5.0,Ka Lo,k@example.org,secret,1,2,True": "bad_id",
        "6,Ka Lo,k@example.org,secret,1626978628000,2,True": "bad_registration_dt",
        "7,Ka Lo,k@example.org,secret,1,2,true": "bad_is_admin",
    }
    users_df = csv_user_ingest(
        spark,
        write_source(tmp_path, user_csv_lines=to_line_records(reason_by_line)),
        target,
    )
    timestamps = datetime(2000, 5, 9, 23, 39, 55), datetime(1970, 1, 1, 0, 0, 5)
    password_hash = hashlib.sha256(b"\\nsecret").hexdigest()
    assert to_sorted_rows(users_df) == [
        (2, 1, 'Ka "K", Lo', "k@example.org", password_hash, *timestamps, True)
    ]
    assert read_quarantine_reasons(target, "quarantined_user_lines") == [
        reason for reason in reason_by_line.values() if reason
    ]
    assert "secret" not in str(
        [
            read_rows(target, name)
            for name in ("ingested_users", "quarantined_user_lines")
        ]
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    line = '1,"{}",0,1'.format('a""' * 200_000)
    source = write_source(
        tmp_path,
        app_users=[user(1)],
        list_csv_lines=to_line_records([line, line.replace('",0', ",0")]),
    )
    assert to_sorted_rows(csv_list_ingest(spark, source).select("title", "status")) == [
        ('a"' * 200_000, "too_long")
    ]


def test_list_files_are_ingested_in_filename_order(spark, target, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        "id,title,created_at,creator_id\n01,again,0,1\n2,orphan,0,9\n3,cut off\n"
    )
    (input_dir / "a.csv").write_bytes(
        b"id,title,created_at,creator_id\r\n1,first,0,1\r\n"
    )
    csv_list_ingest(
        spark, write_source(tmp_path, app_users=[user(1)]), target, files=str(input_dir)
    )
    assert [row["title"] for row in read_rows(target, "ingested_lists")] == ["first"]
    assert read_quarantine_reasons(target, "quarantined_list_lines") == [
        "duplicate",
        "no_parent",
        "wrong_field_count",
    ]


def test_line_ids_increase_monotonically_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(900)]
    for i, file_lines in enumerate([lines[:10], lines[10:800], lines[800:]]):
        (tmp_path / f"{i}.csv").write_text("\n".join(file_lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        rows = to_sorted_rows(read_lines(spark, str(tmp_path)))
    assert [line for *_, line in rows] == lines
    assert len({line_id for line_id, *_ in rows}) == len(lines)
