"""Approximate active user counts over any date range, using one small stored sketch per day.

Theta sketches are used because their estimate depends only on the set of users, not on insertion
order, and because they are exact for small sets.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    lit,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)
from pyspark.sql.types import BinaryType

from tallyhouse.defaults import LAUNCH_DATE, TODAY
from tallyhouse.functions.dates import subtract_days
from tallyhouse.operators.activity import active_days
from tallyhouse.operators.calendars import compute_daily_totals
from tallyhouse.operators.frames import stack
from tallyhouse.schemas import DATE, TODO, columns
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import ChangeSet, Store, Table
from tallyhouse.sources.tables import Source, read_before

# A sketch retains at most 2**14 hashes (128 KB), for a standard error of 0.8%.
LG_NOMINAL_ENTRIES = 14
SKETCH_TABLE = Table(
    columns(date=DATE, sketch=BinaryType()), ("date",), part="year(date)"
)

# Number of hash buckets per day, so that a high-volume day is not skewed onto a single task.
PARTS_PER_DAY = 16


def approx_active_users(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_day: date = LAUNCH_DATE,
    today: date = TODAY,
    refresh_days: int | None = None,
) -> DataFrame:
    """Store a sketch of each day's users, then estimate 1-, 30- and 90-day active users from the sketches.

    After the initial load, ``refresh_days`` limits a run to the todos of that many recent days.
    """
    store = Store(
        spark,
        target or create_scratch_folder(spark, "sketches"),
        {"sketches": SKETCH_TABLE},
    )
    stale_sketches = store.read("sketches")
    lookback_days = None if store.is_new else refresh_days
    if lookback_days is not None:
        stale_sketches = stale_sketches.filter(
            col("date") >= subtract_days(today, lookback_days)
        )
    sketches = build_daily_sketches(
        read_before(spark, source, TODO, today, lookback_days)
    )
    store.commit(
        {
            "sketches": ChangeSet(
                sketches, drop=stale_sketches.filter(col("date") < today)
            )
        }
    )
    return estimate_active_users(
        store.read("sketches"), first_day, subtract_days(today, 1)
    )


def build_daily_sketches(todos: DataFrame) -> DataFrame:
    """Build one ``sketch`` of active users per ``date``."""
    bucket = pmod(F.hash("user_id"), lit(PARTS_PER_DAY))
    partial_sketches = (
        active_days(todos)
        .groupBy("date", bucket)
        .agg(theta_sketch_agg("user_id", LG_NOMINAL_ENTRIES).alias("sketch"))
    )
    return _union_sketches_by_date(partial_sketches)


def estimate_active_users(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate ``dau``, ``mau`` and ``qau`` for each day in a date range.

    Long windows are rolled up from shorter ones, which takes 14 unions per day instead of 120.
    """
    sketches_1d = sketches.filter(
        col("date").between(subtract_days(first_day, 89), last_day)
    )
    sketches_5d = _roll_up_periods(sketches_1d, days=1, times=5)
    sketches_30d = _roll_up_periods(sketches_5d, days=5, times=6)
    sketches_90d = _roll_up_periods(sketches_30d, days=30, times=3)
    estimates = stack(
        period_sketches.select("date", theta_sketch_estimate("sketch").alias(metric))
        for metric, period_sketches in {
            "dau": sketches_1d,
            "mau": sketches_30d,
            "qau": sketches_90d,
        }.items()
    )
    return compute_daily_totals(estimates, first_day, last_day).filter(
        col("date") >= first_day
    )


def _roll_up_periods(sketches: DataFrame, days: int, times: int) -> DataFrame:
    """Merge sketches of trailing ``days``-day windows into sketches of trailing ``days * times``-day windows."""
    end_dates = array(*(date_add("date", days * i) for i in range(times)))
    return _union_sketches_by_date(
        sketches.select(explode(end_dates).alias("date"), "sketch")
    )


def _union_sketches_by_date(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("date").agg(
        theta_union_agg("sketch", LG_NOMINAL_ENTRIES).alias("sketch")
    )
