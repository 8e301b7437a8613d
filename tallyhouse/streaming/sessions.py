"""Incremental sessionization of users' todos.

Spark's built-in session windows are only emitted once the watermark closes them, and process all of
a user's todos in one task. Here a session is stored as one time segment per list it used. Each batch
merges its segments with those of overlapping or adjacent sessions and replaces those sessions. To find
them it reads only its own month partitions, plus the few sessions near a month boundary.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    trunc,
    when,
)

from tallyhouse.functions.dates import to_epoch_seconds, make_seconds_interval
from tallyhouse.operators.frames import stack
from tallyhouse.operators.ordered import accumulate, split_hot_keys
from tallyhouse.operators.skew import semi_join
from tallyhouse.schemas import LONG, TIMESTAMP, columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.store import ChangeSet, Store, Table
from tallyhouse.sources.tables import Source
from tallyhouse.streaming.runner import MicroBatchConfig, read_stream, run_stream

GAP_SECONDS = 30 * 60

SESSION_KEY = ("user_id", "session_start")
SESSIONS_SCHEMA = columns(
    user_id=LONG, session_start=TIMESTAMP, session_end=TIMESTAMP, todos=LONG, lists=LONG
)
SEGMENTS_SCHEMA = columns(
    user_id=LONG,
    session_start=TIMESTAMP,
    list_id=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    todos=LONG,
)

# Sessions are partitioned by month. Those that a todo from another month could extend go in the null partition.
_FIRST_MONTH = f"trunc(date(session_start - INTERVAL {GAP_SECONDS} SECONDS), 'month')"
_LAST_MONTH = f"trunc(date(session_end + INTERVAL {GAP_SECONDS} SECONDS), 'month')"
TABLES = {
    "stretches": Table(
        SEGMENTS_SCHEMA, SESSION_KEY, "trunc(date(session_start), 'month')"
    ),
    "sessions": Table(
        SESSIONS_SCHEMA,
        SESSION_KEY,
        f"if({_FIRST_MONTH} = {_LAST_MONTH}, {_FIRST_MONTH}, NULL)",
    ),
}


def stream_user_sessions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Group each user's todos into sessions that end after more than 30 minutes of inactivity.

    A late todo can extend a session or merge two; superseded sessions are deleted.
    """
    store = Store(spark, target or create_scratch_folder(spark, "sessions"), TABLES)

    def process_batch(todos: DataFrame) -> dict[str, ChangeSet]:
        new_segments = materialize(_build_initial_segments(todos))
        affected_sessions = materialize(
            _filter_adjacent_sessions(
                _read_candidate_sessions(store, new_segments), new_segments
            )
        )
        existing_segments = materialize(
            semi_join(
                store.read("stretches", near=affected_sessions),
                affected_sessions.select(*SESSION_KEY),
            )
        )
        segments = materialize(
            _merge_segments(stack([new_segments, existing_segments]))
        )
        sessions = segments.groupBy(*SESSION_KEY).agg(
            F.max("last_at").alias("session_end"),
            F.sum("todos").alias("todos"),
            count("list_id").alias("lists"),
        )
        return {
            "stretches": ChangeSet(segments, drop=affected_sessions),
            "sessions": ChangeSet(sessions, drop=affected_sessions),
        }

    todos = read_stream(spark, source, "app_todos", pace).select(
        "creator_id", "created_at", "list_id"
    )
    run_stream(todos, store, process_batch, pace)
    return store.read("sessions")


def _build_initial_segments(todos: DataFrame) -> DataFrame:
    """Pre-aggregate todos by user, list and 30-minute bucket, since a user's todos in one bucket always share a session."""
    time_bucket = floor(to_epoch_seconds("created_at") / GAP_SECONDS).alias("slot")
    return (
        todos.groupBy(col("creator_id").alias("user_id"), "list_id", time_bucket)
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("todos"),
        )
        .drop("slot")
    )


def _read_candidate_sessions(store: Store, segments: DataFrame) -> DataFrame:
    """Read stored sessions from the segments' month partitions and from the null (month-boundary) partition."""
    mid_month = date_add(trunc(col("first_at").cast("date"), "month"), 14).cast(
        TIMESTAMP
    )
    session_ends = explode(array(mid_month, lit(None)))
    return store.read(
        "sessions",
        near=segments.select(
            mid_month.alias("session_start"), session_ends.alias("session_end")
        ),
    )


def _filter_adjacent_sessions(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Keep sessions that overlap, or are within the session gap of, the time range of their user's new segments."""
    gap = make_seconds_interval(GAP_SECONDS)
    time_ranges = segments.groupBy("user_id").agg(
        F.min("first_at").alias("start"), F.max("last_at").alias("end")
    )
    overlaps = (col("session_end") >= col("start") - gap) & (
        col("session_start") <= col("end") + gap
    )
    return (
        sessions.join(time_ranges, "user_id")
        .filter(overlaps)
        .select(*SESSION_KEY, "session_end")
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Assign segments to sessions and merge those with the same session and list."""
    # session_start is null for new segments, which breaks ties with stored segments of the same time and list.
    partition_cols = ["user_id"]
    order_cols = ["first_at", "list_id", "session_start"]
    with_previous_end = accumulate(
        split_hot_keys(segments, partition_cols, to_epoch_seconds("first_at")),
        partition_cols,
        order_cols,
        busy_until=(F.max, col("last_at")),
    )
    continues_session = col("first_at") <= col("busy_until") + make_seconds_interval(
        GAP_SECONDS
    )
    new_session_start = when(continues_session, None).otherwise(col("first_at"))
    return (
        accumulate(
            with_previous_end,
            partition_cols,
            order_cols,
            earlier_start=(F.max, new_session_start),
        )
        .groupBy(
            "user_id",
            coalesce(new_session_start, col("earlier_start")).alias("session_start"),
            "list_id",
        )
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("todos").alias("todos"),
        )
    )
