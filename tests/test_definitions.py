"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.definitions import load_sql_definitions
from tallyhouse.jobs import JOBS
from tests.comparing import assert_matches_definition
from tests.sizing import treated_as_large

JOBS_WITH_SQL = sorted(load_sql_definitions())
JOBS_WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in JOBS_WITH_SQL and "database" not in inspect.signature(job).parameters
]


def run_selected_jobs(spark, source: str, request) -> dict[str, Future]:
    """Run the jobs that the selected tests need from this fixture, concurrently since they mostly wait on tiny tables."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def from_small(spark, small, request):
    return run_selected_jobs(spark, small, request)


@pytest.fixture(scope="module")
def from_empty(spark, empty, request):
    return run_selected_jobs(spark, empty, request)


@pytest.fixture(scope="module")
def from_awkward(spark, awkward, request):
    with treated_as_large(spark):
        return run_selected_jobs(spark, awkward, request)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(from_small, small, name):
    assert_matches_definition(from_small[name].result(), name, small)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_skew_handling(
    from_awkward, awkward, name
):
    assert_matches_definition(from_awkward[name].result(), name, awkward)
    assert from_awkward[name].result().num_rows > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(from_empty, empty, name):
    assert_matches_definition(from_empty[name].result(), name, empty)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_have_same_schema_on_empty_and_edge_case_tables(
    from_empty, from_awkward, name
):
    empty_schema = from_empty[name].result().schema
    if name == "gen_users":
        # One of the edge-case users already has the maximum 64-bit ID, so new IDs would overflow.
        with pytest.raises(ValueError, match="ids of 64 bits"):
            from_awkward[name].result()
        return
    result = from_awkward[name].result()
    assert (empty_schema.names, empty_schema.types) == (
        result.schema.names,
        result.schema.types,
    )
    assert result.num_rows > 0
