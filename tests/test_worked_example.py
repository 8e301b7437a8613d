"""Check marts and KPIs against hand-computed values for five users, with a row on every date range boundary."""

import inspect
from datetime import date

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.schemas import ENTITIES
from tallyhouse.sources.catalog import ensure_namespace
from tallyhouse.sources.tables import read_table
from tests.building import todo, todo_list, user, write_source
from tests.comparing import to_sorted_rows

USERS = [
    user(1, "2023-12-01 09:00", "2024-02-29 23:59:59"),
    user(2, "2023-12-15 09:00", "2024-02-10 09:00"),
    user(3, "2024-01-24 09:00", "2024-01-31 18:00"),
    user(4, "2024-02-23 09:00", "2024-03-01 08:00"),
    user(5, "2024-02-24 09:00", "2024-02-24 18:00"),
]
LISTS = [
    todo_list(1, 1, "2023-12-02 09:30"),
    todo_list(2, 1, "2023-12-03 09:30"),
    todo_list(3, 2, "2023-12-16 09:30"),
    todo_list(4, 3, "2024-01-24 09:30"),
    todo_list(5, 4, "2024-02-23 09:30"),
    todo_list(6, 5, "2024-02-24 09:30"),
]
TODOS = [
    todo(1, 1, 1, "2024-01-29 10:00", is_finished=True),
    todo(2, 1, 1, "2024-01-29 11:00", description="phone"),
    todo(3, 1, 2, "2024-01-29 12:00", description="draft"),
    todo(4, 1, 1, "2024-02-29 23:59:59", description="phone", is_finished=True),
    todo(5, 2, 3, "2024-01-30 10:00"),
    todo(6, 3, 4, "2024-01-24 10:00", is_finished=True),
    todo(7, 3, 4, "2024-01-25 10:00", description="draft"),
    todo(8, 3, 4, "2024-01-30 10:00", description="review"),
    todo(9, 3, 4, "2024-01-31 00:00", description="defer"),
    todo(10, 4, 5, "2024-02-23 10:00", is_finished=True),
    todo(11, 4, 5, "2024-02-24 10:00", is_finished=True),
    todo(12, 4, 2, "2024-02-26 10:00", description="review", is_finished=True),
    todo(13, 4, 5, "2024-02-29 10:00", description="phone"),
    todo(14, 4, 5, "2024-03-01 00:00", description="defer"),
]


def day(month: int, day_of_month: int) -> date:
    return date(2024, month, day_of_month)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("example"),
        app_users=USERS,
        app_lists=LISTS,
        app_todos=TODOS,
    )


@pytest.fixture(scope="module")
def run(spark, source):
    return lambda name, **options: to_sorted_rows(
        JOBS[name](spark, source, **options).drop("registration_dt")
    )


@pytest.fixture(scope="module")
def namespace(spark, source) -> str:
    """Create a catalog namespace containing the app tables and both daily marts."""
    name = ensure_namespace(spark, None)
    for entity in ENTITIES:
        read_table(spark, source, entity.table).write.saveAsTable(
            f"{name}.{entity.table}"
        )
    for corrected in (False, True):
        JOBS["agg_daily_user_todo"](spark, f"catalog:{name}", name, corrected=corrected)
    return name


def test_nightly_dim_user_preserves_known_quirks(run):
    assert run("dim_user") == [
        (1, day(2, 29), 4, 3, 4),
        (2, day(1, 30), 1, 1, 1),
        (3, day(1, 31), 4, 4, 4),
        (4, day(3, 1), 5, 5, 5),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("dau", [(day(2, 29), 2)]),
        ("mau", [(day(1, 31), day(2, 29), 3)]),
        ("stickiness", [(2, 3, 2 / 3)]),
        ("new_registrations", [(day(2, 23), day(2, 29), 2)]),
        ("churned_users", [(2, day(1, 30))]),
        ("returned_users", [(1, day(2, 29), 31)]),
        ("avg_lists_per_user", [(5, 6, 1.2)]),
        ("avg_todos_per_user", [(5, 13, 2.6)]),
        ("new_user_4oo7", [(3, day(1, 24), 3, False), (4, day(2, 23), 4, True)]),
        ("kpi_report", [(2, 3, 2, 1, 1, 1.2, 2.6, 2 / 3, 600 / 13, 2, 1)]),
        (
            "list_completion_pct",
            [
                (1, 3, 2, 200 / 3),
                (2, 2, 1, 50),
                (3, 1, 0, 0),
                (4, 4, 1, 25),
                (5, 3, 2, 200 / 3),
                (6, 0, 0, None),
            ],
        ),
    ],
)
def test_kpi_matches_across_file_catalog_and_mart_sources(
    spark, run, namespace, name, expected
):
    assert (
        run(name)
        == to_sorted_rows(JOBS[name](spark, f"catalog:{namespace}"))
        == expected
    )
    if "mart" in inspect.signature(JOBS[name]).parameters:
        without_todos = {
            table: spark.table(f"{namespace}.{table}")
            for table in ("app_users", "app_lists")
        }
        assert (
            to_sorted_rows(
                JOBS[name](
                    spark,
                    without_todos,
                    mart=f"{namespace}.agg_daily_user_todo_corrected",
                )
            )
            == expected
        )


def test_nightly_mart_supports_all_kpis_except_completion_rate(run, namespace):
    mart = f"{namespace}.agg_daily_user_todo"
    assert run("kpi_report", mart=mart) == [
        (2, 3, 2, 1, 1, 1.2, 2.6, 2 / 3, None, 2, 1)
    ]
    assert run("active_users_series", mart=mart) == run("active_users_series")


def test_stream_reads_from_catalog_table(spark, run, namespace):
    assert to_sorted_rows(
        JOBS["stream_user_lifecycle"](spark, f"catalog:{namespace}")
    ) == run("stream_user_lifecycle")


def test_time_series_over_seven_days(run):
    assert [user_count for _, user_count in run("active_users_series", days=7)] == [
        1,
        1,
        0,
        1,
        0,
        0,
        2,
    ]
    assert run("tasks_by_name_series", days=7) == [
        (day(2, 23), "plan", 1),
        (day(2, 24), "plan", 1),
        (day(2, 26), "review", 1),
        (day(2, 29), "phone", 2),
    ]


def test_returned_users_excludes_gap_equal_to_threshold(run):
    assert run("returned_users", days=31) == []


def test_kpi_report_with_custom_date_and_windows(run):
    report = run(
        "kpi_report", today=day(1, 31), active_days=1, new_user_days=6, cohort_days=50
    )
    assert report == [(2, 2, 0, 1, 1, 4 / 3, 7 / 3, 1.0, 200 / 7, 2, 0)]
