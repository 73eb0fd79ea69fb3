"""Tests that each job with a plain SQL equivalent exactly matches DuckDB's result for that SQL."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starwright.jobs import discover_jobs
from starwright.plain_sql import plain_sql
from tests.awkward_feeds import write_edge_case_feeds
from tests.comparing import assert_rows_equal, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if plain_sql(job)}


@pytest.fixture(scope="module")
def inputs(spark, strained, tables, tmp_path_factory) -> dict:
    return {
        "provided": (spark, tables("sf0.001")),
        "awkward": (
            strained,
            write_edge_case_feeds(tmp_path_factory.mktemp("awkward"), seed=1),
        ),
    }


@pytest.fixture(scope="module")
def results(request, inputs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs in a thread pool, since each is mostly idle on small inputs."""

    def run_job(name: str, feeds: str):
        return JOBS[name](*inputs[feeds]).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["feeds"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("feeds", ["provided", "awkward"])
def test_job_matches_reference_sql(name, feeds, inputs, results):
    _, source_dir = inputs[feeds]
    assert_rows_equal(
        results[name, feeds].result(), run_sql(plain_sql(JOBS[name]), source_dir)
    )
