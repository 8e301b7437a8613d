import random
from collections import Counter

import pytest

from tallyhouse.schemas import LONG, columns
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.store import (
    FILES_PER_PARTITION,
    ChangeSet,
    Store,
    Table,
    id_range_partition_expr,
)
from tests.comparing import to_sorted_rows
from tests.sizing import rows_given_to, count_rows_read
from tests.stopping import stopped_at

KEY_VALUE_SCHEMA = columns(key=LONG, value=LONG)
TABLES = {
    "keyed": Table(KEY_VALUE_SCHEMA, ("key",), id_range_partition_expr("key", 100)),
    "log": Table(KEY_VALUE_SCHEMA),
}


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_random_upserts_and_deletes_match_dict_semantics(spark, target, pairs):
    rng = random.Random(0)
    store = Store(spark, target, TABLES)
    expected, log_row_count = {key: rng.getrandbits(60) for key in range(400)}, 0
    store.commit({"keyed": ChangeSet(pairs(*expected.items()))})
    for batch_id in range(12):
        delete_keys, upsert_keys = (rng.sample([None, *range(5)], 2) for _ in range(2))
        rows = [
            (key, rng.getrandbits(60))
            for key in [*upsert_keys, *(range(100, 600) if batch_id == 8 else ())]
        ]
        deletes_df = pairs(*((key, 0) for key in delete_keys))
        store.commit(
            {
                "keyed": ChangeSet(pairs(*rows), drop=deletes_df),
                "log": ChangeSet(pairs(*rows)),
            }
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | dict(rows)
        log_row_count += len(rows)
        assert sorted(to_sorted_rows(store.read("keyed")), key=str) == sorted(
            expected.items(), key=str
        )
    assert Store(spark, target).read("log").count() == log_row_count
    active_files = store.read("keyed").inputFiles() + store.read("log").inputFiles()
    assert store.unused_folders()
    assert not any(
        folder in file for folder in store.unused_folders() for file in active_files
    )


def test_interrupted_commit_leaves_tables_and_progress_unchanged(spark, target, pairs):
    store = Store(spark, target, TABLES)
    store.commit({"keyed": ChangeSet(pairs((1, 1)))}, batch=0)
    with stopped_at(FileSystem, "move"):
        store.commit(
            {"keyed": ChangeSet(pairs((1, 2))), "log": ChangeSet(pairs((1, 2)))},
            batch=1,
        )
    reader = Store(spark, target)
    assert (
        to_sorted_rows(reader.read("keyed")),
        to_sorted_rows(reader.read("log")),
        reader.progress,
    ) == ([(1, 1)], [], {"batch": 0})


def test_rejects_concurrent_writer_mismatched_tables_and_missing_store(
    spark, target, pairs
):
    first_writer = Store(spark, target, TABLES)
    second_writer = Store(spark, target, TABLES)
    first_writer.commit({"log": ChangeSet(pairs((1, 1)))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"log": ChangeSet(pairs((2, 2)))})
    with pytest.raises(ValueError, match="another job's tables"):
        Store(spark, target, {"log": Table(KEY_VALUE_SCHEMA)})
    with pytest.raises(FileNotFoundError):
        Store(spark, f"{target}/elsewhere")


def test_commit_rewrites_only_affected_partitions_and_read_has_no_shuffle(
    spark, target, pairs, as_if_large, capsys
):
    store = Store(spark, target, TABLES)
    store.commit({"keyed": ChangeSet(pairs((1, 1), (101, 1), (201, 1)))})
    unaffected_files = store.read("keyed", near=pairs((250, 0))).inputFiles()
    store.commit({"keyed": ChangeSet(pairs((1, 2)), drop=pairs((101, 0)))})
    files = store.read("keyed").inputFiles()
    assert (
        len(files) == 2
        and len(unaffected_files) == 1
        and set(unaffected_files) < set(files)
    )
    assert to_sorted_rows(spark.read.parquet(*files)) == [(1, 2), (201, 1)]
    store.read("keyed").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_unchanged_rows_are_not_shuffled(spark, target, pairs, as_if_large):
    store = Store(
        spark,
        target,
        {
            "keyed": Table(
                KEY_VALUE_SCHEMA, ("key",), id_range_partition_expr("key", 2000)
            )
        },
    )
    existing = dict.fromkeys([None, *range(6000)], 0)
    upserts = dict.fromkeys([None, *range(0, 7000, 100)], 1)
    store.commit({"keyed": ChangeSet(pairs(*existing.items()))})
    with rows_given_to(type(pairs()), "repartitionByRange") as shuffle_row_counts:
        store.commit({"keyed": ChangeSet(pairs(*upserts.items()), drop=pairs((7, 0)))})
    del existing[7]
    assert sorted(to_sorted_rows(store.read("keyed")), key=str) == sorted(
        (existing | upserts).items(), key=str
    )
    assert sum(shuffle_row_counts) < len(existing) / 10


def test_partition_file_count_stays_bounded_under_repeated_upserts(
    spark, target, pairs, as_if_large
):
    store = Store(spark, target, {"keyed": Table(KEY_VALUE_SCHEMA, ("key",))})
    for key in range(2 * FILES_PER_PARTITION):
        store.commit({"keyed": ChangeSet(pairs((key, 1)))})
        assert len(store.read("keyed").inputFiles()) <= FILES_PER_PARTITION + 1
    assert store.read("keyed").count() == 2 * FILES_PER_PARTITION


def test_large_files_are_copied_without_shuffle_regardless_of_file_count(
    spark, target, pairs, as_if_large, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store.LARGE_FILE_ROWS", 100)
    store = Store(spark, target, {"keyed": Table(KEY_VALUE_SCHEMA, ("key",))})
    num_files = 2 * FILES_PER_PARTITION
    df = spark.range(0, 100 * num_files, numPartitions=num_files).selectExpr(
        "id AS key", "0 AS value"
    )
    store.commit({"keyed": ChangeSet(df, is_dealt=True)})
    assert len(store.read("keyed").inputFiles()) == num_files
    with rows_given_to(type(df), "repartitionByRange") as shuffle_row_counts:
        store.commit({"keyed": ChangeSet(pairs((7, 1)))})
    assert sorted(to_sorted_rows(store.read("keyed"))) == [
        (key, int(key == 7)) for key in range(100 * num_files)
    ]
    assert sum(shuffle_row_counts) < 100


def test_upsert_scans_affected_partitions_once(spark, target, pairs, as_if_large):
    store = Store(
        spark,
        target,
        {
            "keyed": Table(
                KEY_VALUE_SCHEMA, ("key",), id_range_partition_expr("key", 2000)
            )
        },
    )
    store.commit({"keyed": ChangeSet(pairs(*((key, 0) for key in range(6000))))})
    assert (
        4000
        <= count_rows_read(
            spark, lambda: store.commit({"keyed": ChangeSet(pairs((1, 1), (2001, 1)))})
        )
        < 5000
    )


@pytest.mark.parametrize("min_file_bytes", [0, 2**30], ids=["copied", "merged"])
def test_draft_replaces_null_and_duplicate_keys_only_after_commit(
    spark, target, pairs, as_if_large, monkeypatch, min_file_bytes
):
    monkeypatch.setattr("tallyhouse.sources.store.MIN_FILE_BYTES", min_file_bytes)
    store = Store(spark, target, TABLES)
    original_conf = spark.conf.getAll
    replaced = [(None, 0), (None, 1), (1, 0), (1, 0), (200, 0)]
    retained = [(2, 0), (2, 0), (3, None), (100, 0)]
    store.commit({"keyed": ChangeSet(pairs(*replaced, *retained))})
    draft = store.draft("keyed", pairs((None, 0), (1, 0), (1, 1), (200, 0), (300, 0)))
    assert Counter(to_sorted_rows(draft.doubtful)) >= Counter(replaced)
    assert Counter(
        to_sorted_rows(store.survivors("keyed", draft, near=pairs((150, 0))))
    ) == Counter(retained)
    assert Counter(to_sorted_rows(Store(spark, target).read("keyed"))) == Counter(
        replaced + retained
    )
    store.commit({"keyed": ChangeSet(pairs((None, 7), (300, 7)), draft=draft)})
    store.commit({"keyed": ChangeSet(pairs(), draft=store.draft("keyed", pairs()))})
    assert Counter(to_sorted_rows(Store(spark, target).read("keyed"))) == Counter(
        [(None, 7), (300, 7), *retained]
    )
    assert spark.conf.getAll == original_conf
