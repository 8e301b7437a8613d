import csv
import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tallyhouse.jobs import JOBS
from tallyhouse.operators.constraints import validate_constraints
from tallyhouse.plans.audits.consistency import audit_time_order
from tallyhouse.plans.synthetic.additions import (
    gen_capped_last_login,
    gen_lists,
    gen_todos,
    gen_users,
)
from tallyhouse.plans.synthetic.flat_files import (
    generate_list_csv,
    generate_user_csv,
    row_id,
)
from tallyhouse.plans.synthetic.lookalike import generate_lookalike_dataset
from tallyhouse.plans.synthetic.sample import sample_app_dataset
from tallyhouse.schemas import ENTITIES
from tallyhouse.session import setting
from tallyhouse.sources.tables import read_table
from tests.building import todo, todo_list, user, write_source
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql

NOW = datetime(2024, 3, 1)


def read_app_tables(directory: str) -> list[pd.DataFrame]:
    return [
        pd.read_parquet(f"{directory}/{entity.table}.parquet").set_index("id")
        for entity in ENTITIES
    ]


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_uniform(samples) -> None:
    """Assert that samples are uniform on [0, 1] (Kolmogorov-Smirnov test, significance level about 0.1%)."""
    sorted_samples = np.sort(np.asarray(samples, float))
    assert 0 <= sorted_samples[0] and sorted_samples[-1] <= 1
    assert np.abs(
        sorted_samples - np.linspace(0, 1, len(sorted_samples))
    ).max() < 2 / math.sqrt(len(sorted_samples))


def assert_uniform_choices(samples: pd.Series, choices) -> None:
    """Assert that samples contain only the given choices, each equally likely (chi-squared test)."""
    assert samples.isin(choices).all()
    counts = samples.value_counts().reindex(choices, fill_value=0)
    assert ((counts - counts.mean()) ** 2).sum() / counts.mean() < len(
        counts
    ) + 5 * math.sqrt(2 * len(counts))


def assert_uniform_between(timestamps: pd.Series, start, end) -> None:
    """Assert that timestamps are uniform between start and end, or equal to start where end <= start."""
    bounds = pd.DataFrame({"time": timestamps, "start": start, "end": end})
    valid = bounds[bounds.end > bounds.start]
    degenerate = bounds[bounds.end <= bounds.start]
    assert len(valid) + len(degenerate) == len(bounds)
    assert_uniform((valid.time - valid.start) / (valid.end - valid.start))
    assert (degenerate.time == degenerate.start).all()


def check_users(users: pd.DataFrame) -> None:
    assert users.user_name.is_unique and users.email.is_unique
    assert users.email.str.fullmatch(r"[^@]+@example\.(com|net|org)").all()
    assert (
        users[["user_name", "email", "password_hash"]]
        .map(len)
        .stack()
        .between(1, 64)
        .all()
    )
    assert_uniform_between(users.registration_dt, datetime(2021, 3, 1), NOW)
    assert_uniform_between(users.last_login_dt, users.registration_dt, NOW)
    assert 0 < users.is_admin.mean() < 0.025


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name.startswith(("gen", "sample"))]
)
def test_output_depends_on_seed_but_not_on_partitioning(
    spark, small, name, monkeypatch
):
    baseline = JOBS[name](spark, small).toArrow()
    monkeypatch.setattr("tallyhouse.session.ROWS_PER_TASK", 150)
    repartitioned = {
        entity.table: read_table(spark, small, entity.table).repartition(5)
        for entity in ENTITIES
    }
    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        assert_tables_equal(JOBS[name](spark, repartitioned), baseline)
    assert to_sorted_rows(JOBS[name](spark, small, seed=7)) != to_sorted_rows(baseline)


@pytest.mark.parametrize("job", [sample_app_dataset, generate_lookalike_dataset])
def test_refuses_to_overwrite_source_tables(spark, awkward, job):
    with pytest.raises(FileExistsError, match="already holds"):
        job(spark, awkward, f"{awkward}/")


def test_generated_users_avoid_collisions_with_existing_names(spark, tmp_path):
    first = gen_users(spark, write_source(tmp_path / "a", app_users=[user(1)])).first()
    colliding_source = write_source(
        tmp_path / "b",
        app_users=[user(1, user_name=first.user_name, email=first.email)],
    )
    second = gen_users(spark, colliding_source, today=date(2024, 2, 29)).first()
    assert (
        second.id == first.id
        and second.user_name != first.user_name
        and second.email != first.email
    )


def test_capped_last_login(spark, medium):
    users = to_pandas_df(gen_capped_last_login(spark, medium))
    assert_uniform_choices(users.offset_days, range(365))
    uncapped = users.registration_dt + pd.to_timedelta(users.offset_days, "D")
    assert (uncapped > NOW).any() and (
        users.last_login_dt == uncapped.clip(upper=NOW)
    ).all()


def test_list_csv_references_valid_user_ids_and_accepts_custom_template(
    spark, medium, target
):
    users, lists, _ = read_app_tables(medium)
    assert_uniform_choices(
        to_pandas_df(generate_list_csv(spark, medium, target)).creator_id,
        range(1, len(users) + 1),
    )
    template = {
        "id": row_id,
        "colour": lambda rng, name: rng.weighted(
            name, {"red": 1, "never": 0, "blue": 3}
        ),
    }
    colours = to_pandas_df(
        generate_list_csv(spark, medium, target, template=template)
    ).colour
    assert len(colours) == len(lists)
    assert colours.value_counts(normalize=True).to_dict() == pytest.approx(
        {"red": 0.25, "blue": 0.75}, abs=0.03
    )


@pytest.mark.parametrize(("tables", "fraction"), [("medium", 0.1), ("awkward", 0.5)])
def test_sample_contains_sampled_users_data_and_only_referenced_parents(
    spark, request, target, tables, fraction
):
    source = request.getfixturevalue(tables)
    sample = set(
        to_sorted_rows(sample_app_dataset(spark, source, target, fraction=fraction))
    )
    users, lists, todos = read_app_tables(source)
    sampled_ids = {
        id for entity, id, is_sampled in sample if entity == "user" and is_sampled
    }
    assert abs(len(sampled_ids) - fraction * len(users)) <= 1.5 * math.sqrt(len(users))
    owned_lists = lists[lists.creator_id.isin(sampled_ids)]
    owned_todos = todos[todos.creator_id.isin(sampled_ids)]
    parent_lists = lists[lists.index.isin(owned_todos.list_id)].drop(
        owned_lists.index, errors="ignore"
    )
    expected_groups = [
        ("user", sampled_ids & set(users.index), True),
        ("list", owned_lists.index, True),
        ("todo", owned_todos.index, True),
        ("list", parent_lists.index, False),
        ("user", set(parent_lists.creator_id) & set(users.index), False),
    ]
    assert sample == {
        (entity, id, is_sampled)
        for entity, ids, is_sampled in expected_groups
        for id in ids
    }
    for sampled_df, source_df in zip(read_app_tables(target), (users, lists, todos)):
        pd.testing.assert_frame_equal(
            sampled_df.drop(columns="drawn"), source_df.loc[sampled_df.index]
        )


SIMILARITY_STATS_SQL = """
WITH stays AS (
    SELECT count(t.id) AS todos, count(DISTINCT t.created_at::DATE) AS days,
           max(t.created_at)::DATE - min(u.registration_dt)::DATE AS lifetime
    FROM app_users u LEFT JOIN app_todos t ON t.creator_id = u.id GROUP BY u.id
)
SELECT count(*) AS todos,
       (SELECT count(*) FROM app_users) AS users,
       (SELECT count(*) FROM app_lists) AS lists,
       (SELECT avg((year(registration_dt) >= 2023)::INT) FROM app_users) AS recent_sign_ups,
       (SELECT max(todos) / sum(todos) FROM stays) AS busiest_user,
       (SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM app_todos GROUP BY list_id)) AS busiest_list,
       (SELECT avg((todos = 0)::INT) FROM stays) AS never_active,
       (SELECT avg((lifetime > 30)::INT) FROM stays) AS retained,
       (SELECT avg(days) FROM stays) AS active_days,
       avg(is_finished::INT) AS finished,
       avg((isodow(created_at) > 5)::INT) AS weekend,
       avg((hour(created_at) BETWEEN 9 AND 17)::INT) AS office_hours,
       avg((description = (SELECT mode(description) FROM app_todos))::INT) AS commonest_text
FROM app_todos
"""


def test_lookalike_matches_source_statistics_without_leaking_user_data(
    spark, medium, target
):
    generate_lookalike_dataset(spark, medium, target)
    (synthetic_stats,), (real_stats,) = (
        run_sql(path, SIMILARITY_STATS_SQL).to_pylist() for path in (target, medium)
    )
    assert synthetic_stats == pytest.approx(real_stats, rel=0.25)

    (users, _, todos), (real_users, _, real_todos) = read_app_tables(
        target
    ), read_app_tables(medium)
    for column in ("user_name", "email", "password_hash", "registration_dt"):
        assert not users[column].isin(real_users[column]).any()
    creator_counts = real_todos.groupby("description").creator_id.nunique()
    assert not todos.description.isin(creator_counts[creator_counts < 5].index).any()


def test_lookalike_scales_and_satisfies_constraints_on_edge_case_input(
    spark, awkward, empty, target
):
    generate_lookalike_dataset(spark, awkward, target, scale=10)
    assert (
        len(read_app_tables(target)[0])
        == 10 * (read_app_tables(awkward)[0].registration_dt < NOW).sum()
    )
    synthetic_dfs, empty_dfs = (
        {entity: read_table(spark, path, entity.table) for entity in ENTITIES}
        for path in (target, empty)
    )
    validate_constraints(synthetic_dfs, empty_dfs)
    assert to_sorted_rows(audit_time_order(spark, target)) == []


def test_generated_user_names_use_lowest_unused_series_number(spark, tmp_path):
    names = [
        "a.s1.b",
        "a.s2.s4.b",
        "a.s03.b",
        "a.s999999999999.b",
        "a.s1000000000000.6",
        f"a.s{'9' * 30}.b",
    ]
    source = write_source(
        tmp_path, app_users=[user(id, user_name=name) for id, name in enumerate(names)]
    )
    assert gen_users(spark, source, count=1).first().user_name.endswith(".s3.6")


def test_lookalike_preserves_long_tail_of_shared_descriptions(spark, tmp_path):
    todos = [
        todo(id, 1 + id % 5, description=f"task {id // 5}") for id in range(15_000)
    ]
    source = write_source(
        tmp_path,
        app_users=list(map(user, range(1, 6))),
        app_lists=[todo_list(1)],
        app_todos=todos,
    )
    labels_df = (
        generate_lookalike_dataset(spark, source)
        .where("entity = 'todo'")
        .select("label")
        .distinct()
    )
    descriptions = [text for (text,) in to_sorted_rows(labels_df)]
    assert len(descriptions) > 2900 and all(
        text.startswith("task ") for text in descriptions
    )
