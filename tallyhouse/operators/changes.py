"""Apply a change data capture (CDC) feed to a table. For each ``id``, the highest ``change_id`` takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import semi_join
from tallyhouse.schemas import BOOL, LONG, columns


def get_latest_changes(changes: DataFrame, col_names: list[str]) -> DataFrame:
    """Return the latest change per id, with the given columns, its ``change_id`` and a ``deleted`` flag.

    Uses an aggregation so that duplicates and frequently updated ids are combined before the shuffle.
    """
    value_cols = [name for name in col_names if name != "id"]
    version = struct(*value_cols, "change_id", (col("op") == "delete").alias("deleted"))
    return (
        changes.groupBy("id")
        .agg(max_by(version, "change_id").alias("latest"))
        .select("id", "latest.*")
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the table with all upserts and deletes in the change feed applied."""
    unchanged_df = df.join(changes.select("id").distinct(), "id", "left_anti")
    upserts_df = get_latest_changes(changes, df.columns).filter(~col("deleted"))
    return unchanged_df.unionByName(upserts_df.select(*df.columns))


def build_replica_schema(schema: StructType) -> StructType:
    return columns(schema, change_id=LONG, deleted=BOOL)


def snapshot_to_replica(snapshot: DataFrame) -> DataFrame:
    """Initialise a replica from a snapshot. A replica is a copy that tracks each row's latest change.

    Deleted rows are kept as tombstones so that an older, late-arriving change cannot restore them.
    """
    return snapshot.withColumns(
        {"change_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def get_live_rows(replica: DataFrame) -> DataFrame:
    return replica.filter(~col("deleted")).drop("change_id", "deleted")


def get_newer_versions(replica: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into the replica, skipping changes that are already applied or superseded."""
    applied_df = replica.filter(col("change_id").isNotNull()).select(
        "id", col("change_id").alias("applied")
    )
    return (
        get_latest_changes(changes, get_live_rows(replica).columns)
        .join(applied_df, "id", "left")
        .filter(col("applied").isNull() | (col("change_id") > col("applied")))
        .select(*replica.columns)
    )


def compute_signed_deltas(
    replica: DataFrame, new_versions: DataFrame, *, is_sifted: bool = False
) -> DataFrame:
    """Return the replica's replaced live rows with ``sign`` -1 and the new live rows with ``sign`` 1."""
    replaced_df = semi_join(
        get_live_rows(replica), new_versions.select("id").dropna(), is_sifted=is_sifted
    )
    return replaced_df.withColumn("sign", lit(-1)).unionByName(
        get_live_rows(new_versions).withColumn("sign", lit(1))
    )
