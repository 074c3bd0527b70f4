"""Spark session helpers and management of the shared checkpoint directory for intermediate results."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A few compressed megabytes can span hundreds of partition directories, which one task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Observed metrics are delivered as listener events, which must not be dropped under load.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # The JVM does not JIT-compile larger methods, and streams reuse more generated classes than the default cache fits.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tidewell", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any caller-provided session."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        # By default, Spark launches one listing task per directory regardless of the number of cores.
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach and that outlives each of them.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidewell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no caller-specified location."""
    return f"{get_checkpoint_dir(spark)}/tidewell/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage. This truncates the lineage and survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect global aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return materialized, observation.get


def release_intermediates(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced shuffles, broadcasts and checkpoints."""
    gc.collect()
    spark._jvm.System.gc()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items in a thread pool, so the cluster does not idle between Spark jobs."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
