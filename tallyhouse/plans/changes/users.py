"""SCD Type 2 history of each user's name, email and admin flag, maintained from the user change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.operators.ordered import accumulate, split_hot_keys
from tallyhouse.operators.skew import semi_join
from tallyhouse.schemas import BOOL, INT, LONG, TEXT, TIMESTAMP, columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.store import USER_PARTITION_EXPR, ChangeSet, Store, Table
from tallyhouse.sources.tables import Source, read_table

TRACKED_SCHEMA = columns(user_name=TEXT, email=TEXT, is_admin=BOOL)
STATE_SCHEMA = columns(
    columns(user_id=LONG, change_id=LONG), TRACKED_SCHEMA, valid_from=TIMESTAMP
)
HISTORY_SCHEMA = columns(
    columns(user_id=LONG, version=INT),
    TRACKED_SCHEMA,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)

# Sentinel change_id for states from the user table snapshot, which precedes every change.
SNAPSHOT_CHANGE_ID = -(2**63)


def merge_user_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the user change feed into an SCD Type 2 table with one row per user version, and return that table.

    Every state is stored alongside the versions, including login-only updates, because a late-arriving change
    ordered just before a login turns that login into a version. Only users with new states are recomputed.
    """
    tables = {
        "states": Table(STATE_SCHEMA, part=USER_PARTITION_EXPR),
        "history": Table(HISTORY_SCHEMA, ("user_id",), USER_PARTITION_EXPR),
    }
    store = Store(spark, target or create_scratch_folder(spark, "history"), tables)
    user_id = col("id").alias("user_id")
    incoming = read_table(spark, source, "user_changes").select(
        user_id, "change_id", *TRACKED_SCHEMA.names, "changed_at"
    )
    if store.is_new:
        users = read_table(spark, source, "app_users")
        incoming = incoming.union(
            users.select(
                user_id,
                lit(SNAPSHOT_CHANGE_ID),
                *TRACKED_SCHEMA.names,
                "registration_dt",
            )
        )
    with scratch_scope():
        stored_states = store.read("states", near=incoming)
        new_states = materialize(
            incoming.toDF(*STATE_SCHEMA.names)
            .distinct()
            .join(stored_states, ["user_id", "change_id"], "left_anti")
        )
        affected_users = new_states.select("user_id").distinct()
        history = build_scd2_versions(
            new_states.unionByName(semi_join(stored_states, affected_users))
        )
        store.commit({"states": ChangeSet(new_states), "history": ChangeSet(history)})
    return store.read("history")


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Create a numbered version for each state that differs from the previous one, valid until the next version."""
    partition_cols = ["user_id"]
    order_cols = ["change_id"]
    tracked_values = struct(*TRACKED_SCHEMA.names)
    # The structs sort by change_id first, so the max over preceding rows is the previous state.
    with_previous = accumulate(
        split_hot_keys(states, partition_cols, col("change_id")),
        partition_cols,
        order_cols,
        previous=(F.max, struct("change_id", tracked_values.alias("values"))),
    )
    versions = materialize(
        with_previous.filter(~tracked_values.eqNullSafe(col("previous.values"))).drop(
            "previous"
        )
    )
    numbered = accumulate(versions, partition_cols, order_cols, earlier=(F.sum, lit(1)))
    with_next = accumulate(
        numbered,
        partition_cols,
        order_cols,
        backwards=True,
        following=(F.min, struct("change_id", "valid_from")),
    )
    return with_next.select(
        "user_id",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version"),
        *TRACKED_SCHEMA.names,
        "valid_from",
        col("following.valid_from").alias("valid_to"),
    )
