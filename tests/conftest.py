import os
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables, write_tables
from tidewell.session import build_session
from tidewell.sources.tables import TableCommit, Table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.stage.maxConsecutiveAttempts": "100",
        # Beyond 1,000 stages, Spark would evict skipped stages immediately, before ``spark_work`` can query them.
        "spark.ui.retainedStages": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidewell-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override session settings for one test."""
    overridden_keys = []

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(configure: Callable) -> None:
    """Disable AQE partition coalescing so that small inputs span many partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def nothing_is_small(configure: Callable, many_partitions: None) -> None:
    """Disable broadcasts and force every join to use the strategy for large tables with skewed keys."""
    configure(
        {
            "spark.tidewell.broadcastBytes": -1,
            "spark.tidewell.joinBlockRows": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def spark_work(spark: SparkSession) -> Callable:
    """Return a context manager that records the job count (``jobs``) and file input rows (``rows_read``) on exit."""

    @contextmanager
    def collect_metrics() -> Iterator[SimpleNamespace]:
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        metrics = SimpleNamespace()
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        yield metrics
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        job_ids = tracker.getJobIdsForGroup(job_group_id)
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        metrics.jobs, metrics.rows_read = len(job_ids), sum(
            store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
        )

    return collect_metrics


@pytest.fixture
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(30):
            if not stop_event.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture
def fail_at_write(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Make the n-th subsequent table write fail after its files are written but before they are committed."""

    def inject_failure(failing_call: int) -> None:
        original_write = Table.write
        call_counter = iter(range(1, 10_000))

        def failing_write(table: Table, rows) -> TableCommit:
            should_fail = next(call_counter) == failing_call
            commit = original_write(table, rows)
            if should_fail:
                raise OSError("the write died")
            return commit

        monkeypatch.setattr(Table, "write", failing_write)

    return inject_failure
