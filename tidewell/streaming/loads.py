"""Streaming ingestion that stores each signal exactly once.

A duplicate may arrive years after the original, so rows are deduplicated against the target table and no keys are kept
in Spark's state store. Within a batch the earliest row is kept; across batches the stored row takes precedence.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tidewell.feeds import drifter, files, station
from tidewell.feeds.catalog import FEEDS
from tidewell.operators.constraints import registered_ids, with_refusal
from tidewell.operators.keys import exclude_stored_keys
from tidewell.plans import ingest
from tidewell.plans.integrity import with_key_status
from tidewell.plans.registry import get_registered_ids, register
from tidewell.schema import LONG, NORMALIZED, TEXT, columns
from tidewell.session import materialize, new_scratch_path, run_concurrently
from tidewell.sources import csv_folders
from tidewell.sources.inputs import read_table
from tidewell.sources.tables import Table
from tidewell.sources.warehouse import Warehouse
from tidewell.streaming.batches import for_each_labelled_batch
from tidewell.streaming.replay import replay

OUTCOMES_SCHEMA = columns(row_no=LONG, outcome=TEXT)

_FILE_STREAM_LABEL = "file-stream"


def watch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream of the CSV files arriving in ``<path>/<feed>/``, or ``<path>/<feed>/<code>/`` for stations."""
    return csv_folders.stream_folder(spark, path).withMetadata(
        "file_name", {"inbox": str(path)}
    )


def ingest_files(
    deliveries: DataFrame,
    stations: DataFrame,
    warehouse: Warehouse,
    formats: Sequence[str] = (),
) -> DataStreamWriter:
    """Ingest a stream of CSV files with the same semantics as a batch load.

    ``deliveries`` either holds the file contents or comes from ``watch_folder``. Feed registration is idempotent
    across stream restarts.
    """
    dataset_ids = register(
        warehouse, [feed.registration for feed in FEEDS], _FILE_STREAM_LABEL
    )
    registered = get_registered_ids(warehouse, dataset_ids)
    station_lookup = station.prepare_station_lookup(stations)
    inbox = deliveries.schema["file_name"].metadata.get("inbox")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if warehouse.signals.has(label):
            return
        sheets = ingest.materialize_sheets(
            _read_new_files(batch_df, inbox, warehouse)
            if inbox
            else files.open_deliveries(batch_df)
        )
        ingest.quarantine_files(sheets, warehouse, label)
        signals_by_feed = files.normalize(sheets, station_lookup, formats)
        feed_dfs = [
            signals_by_feed[feed].withColumn("dataset_id", lit(id_).cast("long"))
            for feed, id_ in zip(FEEDS, dataset_ids)
        ]
        validated = ingest.validate_batch(
            reduce(DataFrame.unionByName, feed_dfs), registered, warehouse
        )
        ingest.commit_batch(ingest.write_batch(validated, warehouse), warehouse, label)

    return for_each_labelled_batch(deliveries, process_batch)


def _read_new_files(batch_df: DataFrame, inbox: str, warehouse: Warehouse) -> DataFrame:
    """Return sheets for the batch's files, plus any files skipped by Spark that are not already quarantined."""
    sheets = files.read_inbox(
        warehouse.spark, inbox, [row.file_name for row in batch_df.collect()]
    )
    quarantine = warehouse.quarantine("files")
    if not quarantine.parts():
        return sheets
    quarantined_df = (
        quarantine.read()
        .filter("file_id IS NULL")
        .select(col("file_name").alias("noted"))
    )
    newly_skipped_df = sheets.filter("file_id IS NULL").join(
        quarantined_df, col("file_name") == col("noted"), "left_anti"
    )
    return sheets.filter("file_id IS NOT NULL").unionByName(newly_skipped_df)


def ingest_buoys(
    drifter_feed: DataFrame,
    station_feed: DataFrame,
    stations: DataFrame,
    table: Table,
    formats: Sequence[str] = (),
) -> DataStreamWriter:
    """Normalize both live buoy feeds into one table. They run as one stream so the table has a single writer."""
    station_lookup = station.prepare_station_lookup(stations)
    drifter_stream = drifter_feed.select(struct("*").alias("drifting"))
    station_stream = station_feed.select(struct("*").alias("moored"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            return
        drifter_df, station_df = (
            batch_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in batch_df.columns
        )
        signals = drifter.normalize(drifter_df).unionByName(
            station.normalize(station_df, station_lookup, formats)
        )
        table.append(
            exclude_stored_keys(signals, table) if table.parts() else signals, label
        )

    return for_each_labelled_batch(
        drifter_stream.unionByName(station_stream, allowMissingColumns=True),
        process_batch,
    )


def append_signals(
    staged_signals: DataFrame, warehouse: Warehouse, outcomes: Table
) -> DataStreamWriter:
    """Append the valid, new rows from a stream of staged signals and quarantine the rest.

    Each row is recorded in ``outcomes`` as ``appended``, ``invalid`` or ``duplicate``. Signals are written last, so a
    batch retried before that write sees the same table state and produces the same outcomes.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if warehouse.signals.has(label):
            return
        validated_df = with_refusal(
            batch_df, registered_ids(warehouse.registry.read()), ["row_no"]
        )
        invalid_df = validated_df.filter("reason IS NOT NULL").withColumn(
            "outcome", lit("invalid")
        )
        is_new = col("status") == "new"
        outcome_columns = {
            "reason": when(~is_new, "duplicate_key"),
            "outcome": when(is_new, "appended").otherwise("duplicate"),
        }
        valid_df = with_key_status(
            validated_df.filter("reason IS NULL"), warehouse.signals
        ).withColumns(outcome_columns)
        classified_df = materialize(
            invalid_df.unionByName(valid_df.select(*invalid_df.columns))
        )
        rows_by_table = {
            outcomes: classified_df,
            warehouse.quarantine("staged_signals"): classified_df.filter(
                "reason IS NOT NULL"
            ),
        }
        run_concurrently(
            warehouse.spark,
            lambda table: table.append(rows_by_table[table], label),
            rows_by_table,
        )
        warehouse.append_signals(classified_df.filter("reason IS NULL"), label)

    return for_each_labelled_batch(staged_signals, process_batch)


def stream_ingest_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivered files into a new warehouse, and return its signals."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    stations = read_table(spark, data_dir, "stations")
    deliveries = read_table(spark, data_dir, "feed_files")
    replay(
        [deliveries],
        "file_id",
        lambda stream: ingest_files(stream, stations, warehouse),
    )
    return warehouse.signals.read().drop("created_at")


def stream_ingest_buoys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both buoy feeds into a new table, and return it."""
    table = Table(spark, new_scratch_path(spark, "buoys"), NORMALIZED, monthly=True)
    stations = read_table(spark, data_dir, "stations")
    feed_dfs = [
        read_table(spark, data_dir, name) for name in ("drifter_feed", "station_feed")
    ]
    replay(
        feed_dfs,
        "row_no",
        lambda drifter_feed, station_feed: ingest_buoys(
            drifter_feed, station_feed, stations, table
        ),
    )
    return table.read()


def stream_append_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged signals into a copy of the warehouse, and return each row's outcome."""
    warehouse = Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))
    outcomes = Table(spark, new_scratch_path(spark, "outcomes"), OUTCOMES_SCHEMA)
    staged_signals = read_table(spark, data_dir, "staged_signals")
    replay(
        [staged_signals],
        "row_no",
        lambda stream: append_signals(stream, warehouse, outcomes),
    )
    return outcomes.read()
