"""Compare every job that has a SQL definition against the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quarterbook.jobs import JOBS
from quarterbook.sql_files import sql_files
from tests.support.compare import assert_matches_sql, collect_rows

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]
SURROGATE_KEYS = {"load_expense_fact": "expense_id", "store_state_ranking": "agg_id"}


def assert_job_matches_sql(result, name, data_dir):
    if surrogate_key := SURROGATE_KEYS.get(name):
        assert len(result[surrogate_key].drop_null().unique()) == result.num_rows
        result = result.drop_columns(surrogate_key)
    assert_matches_sql(result, name, data_dir)


def run_selected_jobs(request, spark, data_dir) -> dict[str, Future]:
    """Run the jobs of all selected tests using the requesting fixture, concurrently since planning dominates small jobs."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_runs, sample_dir, name):
    assert_job_matches_sql(sample_runs[name].result(), name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_across_partitions(run_on_odd_rows, odd_dir, name):
    result, _ = run_on_odd_rows(name)
    assert result.num_rows > 0
    assert_job_matches_sql(result, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(empty_runs, empty_dir, name):
    result = empty_runs[name].result()
    if name in JOBS_WITH_SQL:
        assert_job_matches_sql(result, name, empty_dir)
    elif name == "refresh_dashboard_answers":
        metrics = sorted(
            collect_rows(
                result.select(["run_no", "section", "total", "mean", "match_count"])
            )
        )
        assert metrics == [(1, "overall", 0, 0, 0), (2, "overall", 0, 0, 0)]
    else:
        assert result.num_rows == 0
