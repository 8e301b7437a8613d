"""Builders for small test tables. All names, email addresses and password hashes are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.schemas import ENTITIES, TABLES, TIMESTAMP
from tallyhouse.sources.tables import read_table, with_month_partition, write_tables


def user(
    id, registration_dt="2024-01-01", last_login_dt="2024-02-29", **others
) -> dict:
    defaults = {
        "user_name": f"user{id}",
        "email": f"user{id}@example.org",
        "password_hash": "x",
        "is_admin": False,
    }
    return (
        {"id": id, "registration_dt": registration_dt, "last_login_dt": last_login_dt}
        | defaults
        | others
    )


def todo_list(id, creator_id=1, created_at="2024-01-01", **others) -> dict:
    return {
        "id": id,
        "creator_id": creator_id,
        "created_at": created_at,
        "title": "home",
    } | others


def todo(id, creator_id=1, list_id=1, created_at="2024-01-02", **others) -> dict:
    defaults = {"description": "plan", "is_finished": False, "finished_at": None}
    return (
        {
            "id": id,
            "creator_id": creator_id,
            "list_id": list_id,
            "created_at": created_at,
        }
        | defaults
        | others
    )


def change(change_id, op, record: dict, arrived_at="2024-03-02", **others) -> dict:
    return (
        {
            "change_id": change_id,
            "op": op,
            "changed_at": arrived_at,
            "arrived_at": arrived_at,
        }
        | record
        | others
    )


def staged(row_no, batch_id, record: dict) -> dict:
    return {"row_no": row_no, "batch_id": batch_id} | record


def write_source(folder: str | Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, with a later mtime than its existing files. Timestamps may be ISO strings."""
    for name, rows in tables.items():
        timestamp_cols = {
            column.name for column in TABLES[name] if column.dataType == TIMESTAMP
        }
        parsed_rows = [
            {
                key: _parse_time(value) if key in timestamp_cols else value
                for key, value in row.items()
            }
            for row in rows
        ]
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        file_path = table_dir / f"delivery-{file_index:03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(parsed_rows, to_arrow_schema(TABLES[name])), file_path
        )
        os.utime(file_path, (1_700_000_000 + file_index,) * 2)
    return str(folder)


def write_partitioned_by_month(spark, source: str, folder: str | Path) -> str:
    """A copy of a source in which the app tables are partitioned by month."""
    tables = {
        path.stem: read_table(spark, source, path.stem)
        for path in Path(source).glob("*.parquet")
    }
    tables |= {
        entity.table: with_month_partition(tables[entity.table], entity)
        for entity in ENTITIES
        if entity.table in tables
    }
    write_tables(spark, str(folder), tables)
    return str(folder)


def read_rows(folder: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def _parse_time(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value
