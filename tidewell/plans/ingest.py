"""End-to-end ingestion: register, normalize and validate the feeds, write their signals, and report on the run.

Every write is labelled with the load's ``run`` ID, which makes loads idempotent. Resuming an interrupted run with the
same ID reuses its registrations and skips committed feeds; rerunning a completed one is a no-op.
"""

import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    size,
    when,
)
from pyspark.sql.types import StructType

from tidewell.feeds import files, station
from tidewell.feeds.catalog import FEEDS, GROUNDWATER, Feed
from tidewell.feeds.raw import RawFeeds
from tidewell.operators.constraints import first_broken_rule, storage_rules
from tidewell.operators.joins import sized
from tidewell.operators.keys import materialize_batch, get_stored_keys
from tidewell.plans.registry import get_registered_ids, register
from tidewell.schema import DOUBLE, LONG, NORMALIZED, SIGNAL_KEY, SIGNALS, TEXT, columns
from tidewell.session import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    run_concurrently,
)
from tidewell.sources import csv_files
from tidewell.sources.inputs import read_table
from tidewell.sources.tables import TableCommit, Table
from tidewell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Above this record count, a file becomes a straggler task that costs more time than repartitioning it would.
LONG_FILE_RECORDS = 100_000

_REJECTED_SCHEMA = StructType([*NORMALIZED, *columns(reason=TEXT)])
_OUTCOMES_SCHEMA = columns(file_id=LONG, reason=TEXT, normalized_value=DOUBLE)


class KeyConflictError(RuntimeError):
    """Raised when a strict load contains signal keys that already exist in the warehouse."""


@dataclass(frozen=True)
class FeedLoadResult:
    """Load counts for one feed. ``skipped`` and ``refused`` are None if a previous attempt committed the feed."""

    feed: str
    dataset_id: int
    inserted: int
    skipped: int | None = None
    refused: int | None = None


@dataclass(frozen=True)
class ValidatedBatch:
    """Signals with their rejection ``reason``, if any. Valid signals with existing keys are counted but excluded."""

    rows: DataFrame
    stored_count: int


def ingest_feeds(
    feeds: RawFeeds,
    warehouse: Warehouse | str,
    *,
    run: str | None = None,
    strict: bool = False,
    formats: Sequence[str] = (),
) -> list[FeedLoadResult]:
    """Load the three raw feed tables into a warehouse, given as an instance or a path.

    Signals with existing keys are skipped. With ``strict``, they raise ``KeyConflictError`` before any signal is
    written. ``formats`` lists additional datetime patterns for parsing station timestamps.
    """
    return ingest(
        feeds.normalized(formats),
        _resolve_warehouse(feeds.stations.sparkSession, warehouse),
        run=run,
        strict=strict,
    )


def ingest_files(
    spark: SparkSession,
    deliveries: DataFrame | Mapping[str, str],
    warehouse: Warehouse | str,
    stations: DataFrame | None = None,
    *,
    run: str | None = None,
    strict: bool = False,
    formats: Sequence[str] = (),
) -> list[FeedLoadResult]:
    """Load CSV files from a DataFrame of file contents or a mapping of feed name to directory or file path.

    Behaves like ``ingest_feeds``. Invalid files are quarantined without affecting the others, and the warehouse's
    ``file_report`` accounts for every record of every file. If ``stations`` is omitted, all station files in a
    directory are assigned to the default station.
    """
    if isinstance(deliveries, DataFrame):
        sheets = files.open_deliveries(deliveries)
        feeds = FEEDS
    else:
        feeds = [feed for feed in FEEDS if feed.name in deliveries]
        if not 0 < len(feeds) == len(deliveries):
            raise ValueError(
                f"Name some of the feeds {[feed.name for feed in FEEDS]}, not {list(deliveries)}"
            )
        sheets = files.read_feed_folders(
            spark, deliveries, station.DEFAULT_STATION[0] if stations is None else None
        )
    return _ingest_sheets(
        sheets,
        feeds,
        _resolve_warehouse(spark, warehouse),
        stations,
        run,
        strict,
        formats,
    )


def ingest_large_file(
    spark: SparkSession,
    source: DataFrame | str,
    feed: Feed,
    warehouse: Warehouse | str,
    stations: DataFrame | None = None,
    station_code: str = station.DEFAULT_STATION[0],
    *,
    run: str | None = None,
    strict: bool = False,
    formats: Sequence[str] = (),
) -> list[FeedLoadResult]:
    """Load one file of any size like ``ingest_files``, from a path or a DataFrame of ``block_no`` and ``content``."""
    if isinstance(source, DataFrame):
        sheets = files.read_file_blocks(source, feed, station_code)
    else:
        sheets = files.read_feed_folders(spark, {feed.name: source}, station_code)
    return _ingest_sheets(
        sheets,
        FEEDS,
        _resolve_warehouse(spark, warehouse),
        stations,
        run,
        strict,
        formats,
    )


def ingest(
    batches: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    *,
    run: str | None = None,
    strict: bool = False,
) -> list[FeedLoadResult]:
    """Load a batch of normalized signals with unique keys for each feed, and overwrite the run report."""
    run = run or _generate_run_id()
    loads = list(iter_feed_loads(batches, warehouse, run, strict))
    report_rows = [(load.feed, load.inserted) for load in loads] + [
        ("TOTAL", sum(load.inserted for load in loads))
    ]
    report_df = create_local_dataframe(
        warehouse.spark, report_rows, columns(feed=TEXT, signals_inserted=LONG)
    )
    warehouse.report.replace(report_df.withColumn("executed_at", localtimestamp()), run)
    return loads


def iter_feed_loads(
    batches: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    run: str,
    strict: bool = False,
) -> Iterator[FeedLoadResult]:
    """Register the feeds, validate and stage them concurrently, then commit sequentially, yielding each result."""
    if len({feed.feature_type for feed in batches}) < len(batches):
        raise ValueError(
            "Feeds of one feature type could repeat each other's keys; load them in separate runs"
        )
    dataset_ids = dict(
        zip(batches, register(warehouse, [feed.registration for feed in batches], run))
    )
    pending_feeds = [
        feed
        for feed in batches
        if not warehouse.signals.has(_make_commit_label(run, feed))
    ]
    registered_ids = get_registered_ids(warehouse, dataset_ids.values())

    def validate_feed(feed: Feed) -> ValidatedBatch:
        signals = batches[feed].withColumn(
            "dataset_id", lit(dataset_ids[feed]).cast("long")
        )
        return validate_batch(signals, registered_ids, warehouse)

    def stage_feed(feed: Feed) -> TableCommit:
        return write_batch(
            validated_batches[feed],
            warehouse,
            lane=(pending_feeds.index(feed), len(pending_feeds)),
        )

    validated_batches = dict(
        zip(
            pending_feeds,
            run_concurrently(warehouse.spark, validate_feed, pending_feeds),
        )
    )
    conflicts = {
        feed.name: batch.stored_count
        for feed, batch in validated_batches.items()
        if batch.stored_count
    }
    if strict and conflicts:
        raise KeyConflictError(f"Signals are already stored: {conflicts}")

    staged_commits = dict(
        zip(pending_feeds, run_concurrently(warehouse.spark, stage_feed, pending_feeds))
    )
    for feed in batches:
        if feed in staged_commits:
            inserted = commit_batch(
                staged_commits[feed], warehouse, _make_commit_label(run, feed)
            )
            load = FeedLoadResult(
                feed.name,
                dataset_ids[feed],
                inserted,
                validated_batches[feed].stored_count,
                staged_commits[feed].set_aside,
            )
        else:
            load = FeedLoadResult(
                feed.name,
                dataset_ids[feed],
                warehouse.signals.written(_make_commit_label(run, feed)).rows,
            )
        log.info("Run %s: %s", run, load)
        yield load


def validate_batch(
    signals: DataFrame, registered_ids: Collection[int], warehouse: Warehouse
) -> ValidatedBatch:
    """Check signals with unique keys for required columns, length limits, a registered dataset and existing keys.

    Only the keys are materialized, and that step is skipped if the warehouse is empty.
    """
    rules = {
        **storage_rules(),
        "dataset_unregistered": ~col("dataset_id").isin(*registered_ids),
    }
    df = signals.withColumn("reason", first_broken_rule(rules))
    if not warehouse.signals.parts():
        return ValidatedBatch(df, 0)
    batch_keys = materialize_batch(df.filter("reason IS NULL").select(*SIGNAL_KEY))
    existing_keys = sized(
        batch_keys.rows.join(
            get_stored_keys(warehouse.signals, batch_keys), SIGNAL_KEY, "left_semi"
        )
    )
    if existing_keys.count:
        existing_df = existing_keys.hinted().withColumn("valid", lit(True))
        df = (
            df.withColumn("valid", isnull("reason"))
            .join(existing_df, existing_df.columns, "left_anti")
            .drop("valid")
        )
    return ValidatedBatch(df, existing_keys.count)


def write_batch(
    batch: ValidatedBatch, warehouse: Warehouse, lane: tuple[int, int] = (0, 1)
) -> TableCommit:
    """Stage a validated batch in one pass, separating rejected signals. Nothing is visible until it is committed."""
    extra_columns = [name for name in batch.rows.columns if name not in SIGNALS.names]
    return warehouse.write_signals(batch.rows, isnotnull("reason"), extra_columns, lane)


def commit_batch(staged_commit: TableCommit, warehouse: Warehouse, label: str) -> int:
    """Quarantine a staged batch's rejected signals, then commit the valid ones and return their count."""
    if staged_commit.set_aside:
        warehouse.quarantine("signals").append(
            warehouse.signals.read_set_aside(staged_commit, _REJECTED_SCHEMA), label
        )
    return warehouse.signals.commit(staged_commit, label)


def materialize_sheets(sheets: DataFrame) -> DataFrame:
    """Materialize the sheets so each file is read and parsed only once, and split very large ones to avoid skew."""
    sheets, metrics = materialize_with_metrics(sheets, longest=F.max(size("records")))
    return (
        sheets
        if (metrics["longest"] or 0) <= LONG_FILE_RECORDS
        else csv_files.split_large_sheets(sheets)
    )


def quarantine_files(sheets: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Record files that cannot be loaded in the quarantine table, each with its rejection reason."""
    rejected_df = (
        files.check_headers(sheets)
        .filter(col("status") != "ok")
        .withColumnRenamed("status", "reason")
    )
    quarantine = warehouse.quarantine("files")
    if count := quarantine.append(rejected_df, label):
        log.warning("%d files cannot be loaded; see %s", count, quarantine.folder.path)


def _ingest_sheets(
    sheets: DataFrame,
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    stations: DataFrame | None,
    run: str | None,
    strict: bool,
    formats: Sequence[str],
) -> list[FeedLoadResult]:
    run, sheets = run or _generate_run_id(), materialize_sheets(sheets)
    station_lookup = station.prepare_station_lookup(
        station.default_stations(warehouse.spark) if stations is None else stations
    )
    batches = {
        feed: df
        for feed, df in files.normalize(sheets, station_lookup, formats).items()
        if feed in feeds
    }
    if warehouse.file_report.has(run):
        return ingest(batches, warehouse, run=run)
    steps = [
        lambda: ingest(batches, warehouse, run=run, strict=strict),
        lambda: materialize(files.compute_load_stats(sheets, station_lookup, formats)),
        lambda: quarantine_files(sheets, warehouse, run),
    ]
    loads, load_stats_df, _ = run_concurrently(
        warehouse.spark, lambda step: step(), steps
    )
    warehouse.file_report.replace(
        _with_file_outcomes(load_stats_df, warehouse.signals, feeds, run), run
    )
    return loads


def _with_file_outcomes(
    load_stats_df: DataFrame, signals: Table, feeds: Sequence[Feed], run: str
) -> DataFrame:
    """Add per-file outcome counts from the run's commits. Remaining valid candidates are counted as duplicates."""

    def read_outcomes(feed: Feed) -> DataFrame:
        commit = signals.written(_make_commit_label(run, feed))
        df = signals.read_parts([commit], _OUTCOMES_SCHEMA).unionByName(
            signals.read_set_aside(commit, _OUTCOMES_SCHEMA)
        )
        return df.withColumn("feed", lit(feed.name))

    count_exprs = {
        "too_long": F.count("reason"),
        "inserted": count_if(isnull("reason")),
        "null_values": count_if(isnull("reason") & isnull("normalized_value")),
    }
    outcomes_by_file = reduce(DataFrame.unionByName, map(read_outcomes, feeds)).groupBy(
        "file_id", "feed"
    )
    counts_df = outcomes_by_file.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    joined_df = load_stats_df.join(counts_df, ["file_id", "feed"], "left")
    duplicates = F.expr(
        " - ".join(["candidates", *files.SKIP_REASONS, "too_long", "inserted"])
    ).alias("duplicates")
    return joined_df.fillna(0, list(count_exprs)).select(
        *joined_df.drop(*count_exprs).columns, duplicates, *count_exprs
    )


def _resolve_warehouse(spark: SparkSession, warehouse: Warehouse | str) -> Warehouse:
    return (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )


def _make_commit_label(run: str, feed: Feed) -> str:
    return f"{run}-{feed.name}"


def _generate_run_id() -> str:
    run = f"run-{uuid.uuid4().hex[:12]}"
    log.info("Starting %s; pass this name to resume it", run)
    return run


def ingest_all_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds into a new warehouse, and return its signals."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ingest_feeds(RawFeeds.read(spark, data_dir), warehouse)
    return warehouse.signals.read().drop("created_at")


def ingest_csv_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into a new warehouse, and return its signals."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ingest_files(
        spark,
        read_table(spark, data_dir, "feed_files"),
        warehouse,
        read_table(spark, data_dir, "stations"),
    )
    return warehouse.signals.read().drop("created_at")


def csv_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into a new warehouse, and return the per-file reconciliation report."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ingest_files(
        spark,
        read_table(spark, data_dir, "feed_files"),
        warehouse,
        read_table(spark, data_dir, "stations"),
    )
    return warehouse.file_report.read().drop("file_name")


def ingest_large_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the well survey from its file blocks into a new warehouse, and return its signals."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ingest_large_file(
        spark, read_table(spark, data_dir, "survey_file_blocks"), GROUNDWATER, warehouse
    )
    return warehouse.signals.read().drop("created_at")


def load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds into a new warehouse, and return the run report."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ingest_feeds(RawFeeds.read(spark, data_dir), warehouse)
    return warehouse.report.read().drop("executed_at")


def ingest_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds into a copy of the warehouse, and return skipped and inserted counts per feed."""
    warehouse = Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))
    loads = ingest_feeds(RawFeeds.read(spark, data_dir), warehouse)
    rows = [
        (
            load.feed,
            load.dataset_id,
            load.skipped + load.inserted,
            load.skipped,
            load.inserted,
        )
        for load in loads
    ]
    return create_local_dataframe(
        spark,
        rows,
        columns(feed=TEXT, dataset_id=LONG, offered=LONG, skipped=LONG, inserted=LONG),
    )


def ingest_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load after its first feed, resume it, and summarize each dataset."""
    path = new_scratch_path(spark, "warehouse")
    run = _generate_run_id()
    batches = RawFeeds.read(spark, data_dir).normalized()
    next(iter_feed_loads(batches, Warehouse(spark, path), run))

    warehouse = Warehouse(spark, path)
    loads = ingest(batches, warehouse, run=run)
    feed_name = coalesce(
        *(when(col("dataset_id") == load.dataset_id, load.feed) for load in loads)
    )
    signals_by_dataset = warehouse.signals.read().groupBy("dataset_id")
    totals_df = signals_by_dataset.agg(
        F.count("*").alias("total_signals"),
        F.count("normalized_value").alias("measured_signals"),
        F.min("timestamp").alias("earliest_signal"),
        F.max("timestamp").alias("latest_signal"),
    )
    registry_df = warehouse.registry.read().select(
        "dataset_id", feed_name.alias("feed")
    )
    return registry_df.join(totals_df, "dataset_id", "left").fillna(
        0, ["total_signals", "measured_signals"]
    )
