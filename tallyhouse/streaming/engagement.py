"""Streaming engagement metrics: active users, lifecycle events and new-user activation.

The stateful aggregations hold one set of active days per user. Sets are partially aggregated before the
shuffle and bounded by the number of calendar days, so a user with many todos costs no more than a daily visitor.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    date_diff,
    explode,
    get,
    inline,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.defaults import ACTIVATION_DAYS, ACTIVE_DAYS, TODAY
from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.activity import (
    active_days,
    compute_active_user_deltas,
    is_in_first_week,
)
from tallyhouse.operators.calendars import running_total_by_date
from tallyhouse.operators.frames import stack
from tallyhouse.schemas import BOOL, DATE, DOUBLE, LONG, TEXT, columns
from tallyhouse.sources.scratch import materialize, create_scratch_folder
from tallyhouse.sources.store import USER_PARTITION_EXPR, ChangeSet, Store, Table
from tallyhouse.sources.tables import Source
from tallyhouse.streaming.runner import MicroBatchConfig, read_stream, run_stream

SERIES_SCHEMA = columns(date=DATE, dau=LONG, mau=LONG, stickiness=DOUBLE)
EVENTS_SCHEMA = columns(user_id=LONG, date=DATE, event=TEXT)
ACTIVATION_SCHEMA = columns(
    user_id=LONG, registration_date=DATE, active_days=LONG, activated=BOOL
)


def stream_active_users(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Compute exact DAU, MAU and stickiness for every day with activity.

    The series is the running total of the deltas stored in ``steps``. Each batch adds its users' deltas
    including their new active days and retracts their previous deltas. Month partitions more than 30 days
    from every new day would cancel out, so they are not read.
    """
    tables = {
        "days": Table(columns(user_id=LONG, date=DATE), part="trunc(date, 'month')"),
        "steps": Table(columns(date=DATE, dau=LONG, mau=LONG), key=("date",)),
        "series": Table(SERIES_SCHEMA, key=("date",)),
    }
    store = Store(spark, target or create_scratch_folder(spark, "audience"), tables)
    window_days = {"dau": 1, "mau": ACTIVE_DAYS}
    nearby_dates = transform(
        sequence(lit(-ACTIVE_DAYS), lit(ACTIVE_DAYS)),
        lambda offset: date_add("date", offset),
    )

    def process_batch(todos: DataFrame) -> dict[str, ChangeSet]:
        batch_days = materialize(active_days(todos))
        nearby_days = store.read(
            "days",
            near=batch_days.select("date")
            .distinct()
            .select(explode(nearby_dates).alias("date")),
        )
        existing_days = nearby_days.join(
            batch_days.select("user_id").distinct(), "user_id", "left_semi"
        )
        new_days = batch_days.join(existing_days, ["user_id", "date"], "left_anti")
        retractions = compute_active_user_deltas(
            existing_days, window_days
        ).withColumns({metric: -col(metric) for metric in window_days})
        all_deltas = stack(
            [
                store.read("steps"),
                compute_active_user_deltas(
                    existing_days.unionByName(new_days), window_days
                ),
                retractions,
            ]
        )
        deltas = materialize(
            all_deltas.groupBy("date").agg(
                *(F.sum(metric).alias(metric) for metric in window_days)
            )
        )
        series = (
            deltas.withColumns(
                {metric: running_total_by_date(metric) for metric in window_days}
            )
            .filter(col("dau") > 0)
            .withColumn("stickiness", col("dau") / col("mau"))
        )
        return {
            "days": ChangeSet(new_days),
            "steps": ChangeSet(deltas),
            "series": ChangeSet(series),
        }

    run_stream(
        read_stream(spark, source, "app_todos", pace).select(
            "creator_id", "created_at"
        ),
        store,
        process_batch,
        pace,
    )
    return store.read("series")


def stream_user_lifecycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    today: date = TODAY,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Return each user's started, churned and returned events as of ``today``.

    A late todo can undo a churn or move a start date, so each batch replaces all events for its users. The
    churn after a user's last active day is stored future-dated, so it takes effect without further input.
    """
    tables = {"events": Table(EVENTS_SCHEMA, ("user_id",), USER_PARTITION_EXPR)}
    store = Store(spark, target or create_scratch_folder(spark, "lifecycle"), tables)
    days_by_user = (
        read_stream(spark, source, "app_todos", pace)
        .groupBy(col("creator_id").alias("user_id"))
        .agg(sort_array(collect_set(truncate_to_day("created_at"))).alias("days"))
    )
    run_stream(
        days_by_user,
        store,
        lambda users: {"events": ChangeSet(_build_lifecycle_events(users))},
        pace,
    )
    # Starts and returns require a todo on that date, and today's todos don't count yet. Churns require no todo.
    is_effective = (col("date") < today) | (
        (col("date") == today) & (col("event") == "churned")
    )
    return store.read("events").filter(is_effective)


def stream_new_user_4oo7(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: MicroBatchConfig = MicroBatchConfig()
) -> DataFrame:
    """Count each signed-up user's active days in their first week, and flag those with at least four as activated.

    Sign-ups and todos are unioned and aggregated by user rather than joined, so they can arrive in either order.
    """
    tables = {"activation": Table(ACTIVATION_SCHEMA, ("user_id",), USER_PARTITION_EXPR)}
    store = Store(spark, target or create_scratch_folder(spark, "activation"), tables)
    is_insert = col("op") == "insert"
    sign_ups = (
        read_stream(spark, source, "user_changes", pace)
        .filter(is_insert)
        .select(
            col("id").alias("user_id"),
            "change_id",
            truncate_to_day("registration_dt").alias("registration_date"),
        )
    )
    todos = (
        read_stream(spark, source, "todo_changes", pace)
        .filter(is_insert & col("creator_id").isNotNull())
        .select(
            col("creator_id").alias("user_id"),
            truncate_to_day("created_at").alias("date"),
        )
    )
    users = (
        stack([sign_ups, todos])
        .groupBy("user_id")
        .agg(
            min_by("registration_date", "change_id").alias("registration_date"),
            collect_set("date").alias("days"),
        )
    )
    activation = (
        users.filter(col("registration_date").isNotNull())
        .withColumn(
            "active_days",
            size(
                F.filter(
                    "days", lambda day: is_in_first_week(day, col("registration_date"))
                )
            ),
        )
        .withColumn("activated", col("active_days") >= ACTIVATION_DAYS)
    )
    run_stream(
        activation,
        store,
        lambda updated_users: {"activation": ChangeSet(updated_users)},
        pace,
    )
    return store.read("activation")


def _build_lifecycle_events(days_by_user: DataFrame) -> DataFrame:
    """Derive events from each user's sorted ``days``: a start or return, and a churn, for each period of activity."""
    days = col("days")

    def is_period_boundary(earlier: Column, later: Column) -> Column:
        return coalesce(date_diff(later, earlier) > ACTIVE_DAYS, lit(True))

    def make_event(day: Column, name: Column) -> Column:
        return struct(day.alias("date"), name.alias("event"))

    period_starts = F.filter(
        days, lambda day, index: is_period_boundary(get(days, index - 1), day)
    )
    period_ends = F.filter(
        days, lambda day, index: is_period_boundary(day, get(days, index + 1))
    )
    start_events = transform(
        period_starts,
        lambda day, index: make_event(
            day, when(index == 0, "started").otherwise("returned")
        ),
    )
    churn_events = transform(
        period_ends,
        lambda day: make_event(date_add(day, ACTIVE_DAYS + 1), lit("churned")),
    )
    return days_by_user.select("user_id", inline(concat(start_events, churn_events)))
