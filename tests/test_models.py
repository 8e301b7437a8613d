"""Verify that the models beat their baselines on the holdout period without data leakage."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.models.automation import (
    detect_automated_accounts,
    kpi_report_without_automated,
)
from tallyhouse.plans.models.churn import predict_churn
from tallyhouse.plans.models.completion import predict_todo_completion
from tallyhouse.plans.models.forecast import forecast_active_users
from tallyhouse.plans.models.segments import segment_users
from tallyhouse.sources.tables import read_table
from tests.building import todo, user, write_source
from tests.comparing import (
    assert_matches_definition,
    assert_tables_equal,
    to_sorted_rows,
    run_sql,
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def assert_beats_constant_baseline(labels: pd.Series, probabilities: pd.Series) -> None:
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def read_todos_before(spark, source: str, cutoff_date: str) -> dict:
    return {
        "app_todos": read_table(spark, source, "app_todos").where(
            col("created_at").cast("date") < cutoff_date
        )
    }


def test_churn(spark, medium):
    result = predict_churn(spark, medium).toArrow()
    expected_sql = """
        SELECT creator_id AS user_id, (min(age) FILTER (age > 0))::INT AS idle_days,
               NOT bool_or(age BETWEEN -29 AND 0) AS churned
        FROM (SELECT creator_id, DATE '2024-01-31' - created_at::DATE AS age FROM app_todos)
        GROUP BY creator_id HAVING idle_days <= 30
    """
    assert_tables_equal(
        result.drop_columns("churn_probability"), run_sql(medium, expected_sql)
    )
    users = result.to_pandas()
    assert_beats_constant_baseline(users.churned, users.churn_probability)
    idle_days_auc = area_under_curve(users.churned, users.idle_days)
    assert (
        area_under_curve(users.churned, users.churn_probability) >= idle_days_auc - 0.02
    )
    without_holdout_df = predict_churn(
        spark, read_todos_before(spark, medium, "2024-01-31")
    )
    assert_tables_equal(
        without_holdout_df.drop("churned"), result.drop_columns("churned")
    )


def test_completion(spark, medium):
    result = predict_todo_completion(spark, medium).toArrow()
    expected_sql = """
        SELECT id AS todo_id,
               (is_finished AND finished_at BETWEEN created_at AND created_at + INTERVAL 168 HOUR) IS TRUE
                   AS finished_in_week
        FROM app_todos WHERE created_at::DATE BETWEEN '2024-01-24' AND '2024-02-22'
    """
    assert_tables_equal(
        result.drop_columns("probability"), run_sql(medium, expected_sql)
    )
    todos = result.to_pandas()
    assert_beats_constant_baseline(todos.finished_in_week, todos.probability)
    assert area_under_curve(todos.finished_in_week, todos.probability) >= 0.6
    is_finished = col("is_finished") & (col("created_at").cast("date") < "2024-01-17")
    masked_source = {
        "app_todos": read_table(spark, medium, "app_todos").withColumn(
            "is_finished", is_finished
        )
    }
    without_holdout_df = predict_todo_completion(spark, masked_source)
    assert_tables_equal(
        without_holdout_df.drop("finished_in_week"),
        result.drop_columns("finished_in_week"),
    )


def test_forecast(spark, medium):
    result = forecast_active_users(spark, medium).toArrow()
    holdout = result.to_pandas().sort_values("date")
    todos = pd.read_parquet(f"{medium}/app_todos.parquet")
    daily_users = todos.resample("D", on="created_at").creator_id.nunique()
    assert list(holdout.actual) == list(daily_users["2024-02-16":"2024-02-29"])
    baseline = daily_users[:"2024-02-15"].tail(28).mean()
    assert (holdout.forecast - holdout.actual).abs().sum() < (
        baseline - holdout.actual
    ).abs().sum()
    without_holdout_df = forecast_active_users(
        spark, read_todos_before(spark, medium, "2024-02-16")
    )
    assert_tables_equal(
        without_holdout_df.drop("actual"), result.drop_columns("actual")
    )


@pytest.mark.parametrize("weekend_users", [3, 10])
def test_forecast_reproduces_pure_weekly_seasonality(spark, tmp_path, weekend_users):
    days = (datetime(2024, 2, 29) - timedelta(lag) for lag in range(70))
    visits = [
        (id, day)
        for day in days
        for id in range(weekend_users if day.weekday() > 4 else 10)
    ]
    source = write_source(
        tmp_path,
        app_todos=[todo(n, id, created_at=day) for n, (id, day) in enumerate(visits)],
    )
    for _, actual, forecast in to_sorted_rows(forecast_active_users(spark, source)):
        assert forecast == pytest.approx(actual, abs=0.01)


@pytest.mark.parametrize("history", [1, 3, 20])
def test_forecast_preserves_level_of_short_constant_history(spark, tmp_path, history):
    visits = [
        (id, datetime(2024, 2, 15) - timedelta(lag))
        for lag in range(history)
        for id in range(6)
    ]
    source = write_source(
        tmp_path,
        app_todos=[todo(n, id, created_at=day) for n, (id, day) in enumerate(visits)],
    )
    assert [
        row[2] for row in to_sorted_rows(forecast_active_users(spark, source))
    ] == pytest.approx([6] * 14, abs=0.01)


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_segment_clusters_are_compact_and_converged(spark, request, tables):
    source = request.getfixturevalue(tables)
    result = segment_users(spark, source).toArrow()
    expected_sql = """
        SELECT creator_id AS user_id, count(*) AS todos, count(DISTINCT created_at::DATE) AS active_days,
               count(DISTINCT list_id) AS lists, avg(is_finished::INT) AS finished_share
        FROM app_todos WHERE created_at < '2024-03-01' GROUP BY creator_id
    """
    assert_tables_equal(result.drop_columns("segment"), run_sql(source, expected_sql))
    users = result.to_pandas()
    features = np.log1p(users[["todos", "active_days", "lists"]]).assign(
        finished=users.finished_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.todos.is_monotonic_increasing
    )
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        distances[users.index, users.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    ("todos_per_user", "segments"), [([1, 1, 1], [0, 0, 0]), ([1, 1, 3], [0, 0, 1])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, todos_per_user, segments
):
    todos = [
        todo(10 * id + n, id, n, f"2024-01-0{n + 1}", is_finished=n > 0)
        for id, count in enumerate(todos_per_user)
        for n in range(count)
    ]
    assert [
        row[-1]
        for row in to_sorted_rows(
            segment_users(spark, write_source(tmp_path, app_todos=todos))
        )
    ] == segments


def test_flags_bulk_import_and_scheduled_accounts_but_not_heavy_or_nighttime_users(
    spark, tmp_path
):
    def make_time(**offset) -> datetime:
        return datetime(2024, 1, 1) + timedelta(**offset)

    times = {
        id: [
            make_time(days=n // 2, hours=9 + n % 9, seconds=7 * n + id)
            for n in range(40)
        ]
        for id in range(10, 30)
    }
    times[1] = [make_time(days=n // 200, hours=6) for n in range(1000)]
    times[2] = [make_time(hours=n) for n in range(1000)]
    times[3] = [
        make_time(days=n // 30, hours=8 + n % 10, seconds=7 * n % 3600)
        for n in range(1000)
    ]
    times[4] = [
        make_time(days=n // 3, hours=22 + n % 7, seconds=7 * n) for n in range(90)
    ]
    times[5] = [make_time(hours=6)] * 3
    todos = [
        todo(1000 * id + n, id, created_at=time)
        for id, user_times in times.items()
        for n, time in enumerate(user_times)
    ]
    source = write_source(
        tmp_path,
        app_users=[user(id) for id in range(2, 30)],
        app_lists=[],
        app_todos=todos,
    )
    accounts = detect_automated_accounts(spark, source).toArrow().to_pandas()
    assert (
        sorted(accounts.user_id) == list(range(1, 30))
        and accounts.score.between(0, 1).all()
    )
    assert sorted(accounts[accounts.is_automated].user_id) == [1, 2]
    human_source = write_source(
        tmp_path / "people",
        app_users=[user(id) for id in range(3, 30)],
        app_lists=[],
        app_todos=[row for row in todos if row["creator_id"] > 2],
    )
    assert_matches_definition(
        kpi_report_without_automated(spark, source), "kpi_report", human_source
    )
