"""Test that every deterministic job matches its reference SQL on sample, edge-case and empty data."""

import importlib.util
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.comparing import assert_same_rows, run_sql
from tidewell.__main__ import jobs
from tidewell.plans import ingest, ingest_sql
from tidewell.streaming import loads


def _jobs_with_sql() -> dict[str, tuple[Callable, str]]:
    """Pair each ``module.name_job`` with its reference query ``module_sql.NAME``, skipping jobs without one."""
    job_queries = {}
    for name, job in jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            if query := getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            ):
                job_queries[name] = job, query
    return job_queries


def _without_signal_id(job: Callable) -> Callable:
    return lambda spark, data_dir: job(spark, data_dir).drop("signal_id")


JOBS = {
    **_jobs_with_sql(),
    "ingest_all_feeds": (
        _without_signal_id(ingest.ingest_all_feeds_job),
        ingest_sql.SIGNALS_OF_FEEDS,
    ),
    "ingest_csv_files": (
        _without_signal_id(ingest.ingest_csv_files_job),
        ingest_sql.SIGNALS_OF_FILES,
    ),
    "ingest_large_csv": (
        _without_signal_id(ingest.ingest_large_csv_job),
        ingest_sql.SIGNALS_OF_BLOCKS,
    ),
    "stream_ingest_files": (
        _without_signal_id(loads.stream_ingest_files_job),
        ingest_sql.SIGNALS_OF_FILES,
    ),
}


def _assert_job_matches_sql(spark: SparkSession, name: str, data_dir: str) -> int:
    job, query = JOBS[name]
    expected = run_sql(data_dir, query)
    assert_same_rows(job(spark, data_dir), expected)
    return expected.num_rows


@pytest.fixture(scope="class")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run all selected cases in a thread pool, since query planning dominates the runtime on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {
        (case["name"], case["data"]): request.getfixturevalue(case["data"])
        for case in cases
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, data): pool.submit(_assert_job_matches_sql, spark, name, path)
            for (name, data), path in data_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("name", JOBS)
    @pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
    def test_same_rows(self, comparisons, name, data):
        row_count = comparisons[name, data].result()
        assert row_count > 0 or data == "empty_dir"


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0]},
        {"a": [1.0, 2.1]},
        {"a": [1, 2]},
        {"b": [1.0, 2.0]},
        {"a": [1.0, None]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [1.0, 2.0]}), pa.table(other))
