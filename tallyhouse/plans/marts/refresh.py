"""Refresh jobs for the stored marts.

Every job takes the warehouse ``namespace`` and the ``location`` to use if it has to be created.
Without a namespace, the marts are written to scratch space. Daily marts are partitioned by day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.dates import is_in_date_range
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.frames import stack
from tallyhouse.operators.tallies import date_by_registration
from tallyhouse.plans.marts.tables import daily_mart, user_dimension
from tallyhouse.schemas import DAILY_MART_SCHEMA, TODO, USER_DIMENSION_SCHEMA
from tallyhouse.sources.catalog import CatalogTable, ensure_namespace
from tallyhouse.sources.tables import Source, read_before, read_table

DAILY_TABLE = "agg_daily_user_todo"
CORRECTED_TABLE = "agg_daily_user_todo_corrected"
DIMENSION_TABLE = "dim_user"


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    *,
    location: str | None = None,
) -> DataFrame:
    """Rebuild the daily mart, then the user dimension from it, and return the union of both.

    This is the nightly job. Each step fully overwrites its table, so it is safe to rerun after any interruption.
    """
    daily_table = rebuild_daily_mart(
        spark, source, ensure_namespace(spark, namespace, location)
    )
    dimension_table = _rebuild_dimension(daily_table)
    output_columns = (
        "mart",
        "user_id",
        "registration_dt",
        "date",
        "todos",
        "lists",
        "finished",
    )
    return stack(
        table.read().select(lit(table.name), "*").toDF(*output_columns)
        for table in (daily_table, dimension_table)
    )


def agg_daily_user_todo(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    *,
    location: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Rebuild only the daily activity mart, or the separate ``corrected`` mart, and return the stored rows."""
    return rebuild_daily_mart(
        spark, source, ensure_namespace(spark, namespace, location), corrected=corrected
    ).read()


def dim_user(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    *,
    location: str | None = None,
) -> DataFrame:
    """Rebuild the user dimension from the stored daily mart, building the mart first if it doesn't exist."""
    daily_table = _get_or_build_daily_mart(
        spark, source, ensure_namespace(spark, namespace, location)
    )
    return _rebuild_dimension(daily_table).read()


def refresh_date_range(
    spark: SparkSession,
    source: Source,
    namespace: str | None = None,
    *,
    first_day: date = date(2024, 2, 23),
    last_day: date = date(2024, 3, 7),
    location: str | None = None,
) -> DataFrame:
    """Rebuild a date range of the stored daily mart from the todos and their change feed, and return the mart.

    Partitions in the range that no longer have any todos are cleared; those outside it are unchanged.
    If the mart doesn't exist yet, it is first built in full.
    """
    if first_day > last_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    daily_table = _get_or_build_daily_mart(
        spark, source, ensure_namespace(spark, namespace, location)
    )
    users = read_table(spark, source, "app_users")
    # Reading only the range is safe: stored todos always have a timestamp, and each change carries the full row.
    stored_todos = read_before(
        spark,
        source,
        TODO,
        last_day + timedelta(days=1),
        (last_day - first_day).days + 1,
    )
    todos = apply_changes(
        stored_todos,
        date_by_registration(read_table(spark, source, "todo_changes"), users),
    )
    daily_table.replace_days(
        daily_mart(
            todos.filter(is_in_date_range("created_at", first_day, last_day)), users
        ),
        first_day,
        last_day,
    )
    return daily_table.read()


def get_daily_table(
    spark: SparkSession, namespace: str, *, corrected: bool = False
) -> CatalogTable:
    return CatalogTable(
        spark,
        namespace,
        CORRECTED_TABLE if corrected else DAILY_TABLE,
        DAILY_MART_SCHEMA,
        day="date",
    )


def rebuild_daily_mart(
    spark: SparkSession, source: Source, namespace: str, *, corrected: bool = False
) -> CatalogTable:
    todos = read_table(spark, source, "app_todos")
    users = read_table(spark, source, "app_users")
    daily_table = get_daily_table(spark, namespace, corrected=corrected).ensure()
    daily_table.replace_rows(daily_mart(todos, users, corrected=corrected))
    return daily_table


def _get_or_build_daily_mart(
    spark: SparkSession, source: Source, namespace: str
) -> CatalogTable:
    daily_table = get_daily_table(spark, namespace).ensure()
    return (
        daily_table
        if daily_table.has_files()
        else rebuild_daily_mart(spark, source, namespace)
    )


def _rebuild_dimension(daily_table: CatalogTable) -> CatalogTable:
    dimension_table = CatalogTable(
        daily_table.spark, daily_table.namespace, DIMENSION_TABLE, USER_DIMENSION_SCHEMA
    ).ensure()
    dimension_table.replace_rows(user_dimension(daily_table.read()))
    return dimension_table
