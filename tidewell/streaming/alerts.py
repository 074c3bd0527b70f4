"""Streaming alerts for anomalous values and for new signals in a watched area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from tidewell.operators.projection import filter_measured
from tidewell.plans.search import SavedSearches
from tidewell.plans.standard import compute_anomaly_threshold
from tidewell.schema import DOUBLE, LONG, POSITION, TEXT, TIME, columns
from tidewell.session import new_scratch_path
from tidewell.sources.inputs import read_signals, read_table
from tidewell.sources.tables import KeyedTable
from tidewell.streaming.batches import for_each_labelled_batch
from tidewell.streaming.replay import replay

ALERTS_SCHEMA = columns(
    row_no=LONG,
    source_id=TEXT,
    timestamp=TIME,
    feature_type=TEXT,
    normalized_value=DOUBLE,
    threshold=DOUBLE,
)


def write_anomaly_alerts(
    staged_df: DataFrame, history_df: DataFrame, path: str, num_stddevs: float = 2.0
) -> DataStreamWriter:
    """Append incoming rows above the anomaly threshold of ``history_df`` to the Parquet table at ``path``.

    The threshold is computed once, at call time, so a burst of high values cannot raise it and go undetected.
    """
    threshold = lit(
        compute_anomaly_threshold(history_df, num_stddevs).first().threshold
    ).cast("double")
    alerts_df = (
        filter_measured(staged_df)
        .withColumn("threshold", threshold)
        .filter("normalized_value > threshold")
    )
    return (
        alerts_df.select(*ALERTS_SCHEMA.names)
        .writeStream.format("parquet")
        .option("path", str(path))
    )


class AreaWatch:
    """Track the number of signals from each load that fall within each saved search's radius and time range."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            search_id=LONG, load_id=LONG, signal_count=LONG, latest_signal=TIME
        )
        self.table = KeyedTable(spark, path, schema, ["search_id", "load_id"])

    def follow(self, staged_df: DataFrame, searches_df: DataFrame) -> DataStreamWriter:
        """Update the table incrementally from a stream of staged signals. A load may span multiple micro-batches."""
        saved_searches = SavedSearches(searches_df)

        def merge_batch(batch_df: DataFrame, label: str) -> None:
            aggregations = count("*").alias("signal_count"), F.max("timestamp").alias(
                "latest_signal"
            )
            match_counts_df = saved_searches.answer(
                batch_df, "row_no", "load_id", *aggregations
            )
            self.table.merge(
                match_counts_df,
                label,
                signal_count=F.sum("signal_count"),
                latest_signal=F.max("latest_signal"),
            )

        return for_each_labelled_batch(
            staged_df.select("row_no", "load_id", "timestamp", *POSITION), merge_batch
        )


def stream_anomaly_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged signals against the stored history, and return the alerts."""
    path = new_scratch_path(spark, "alerts")
    history_df = read_signals(spark, data_dir)
    staged_df = read_table(spark, data_dir, "staged_signals")
    replay(
        [staged_df],
        "row_no",
        lambda stream_df: write_anomaly_alerts(stream_df, history_df, path),
    )
    return spark.read.schema(ALERTS_SCHEMA).parquet(path)


def stream_area_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged signals against the saved searches, and return match counts per search and load."""
    watch = AreaWatch(spark, new_scratch_path(spark, "area-watch"))
    searches_df = read_table(spark, data_dir, "search_requests")
    replay(
        [read_table(spark, data_dir, "staged_signals")],
        "row_no",
        lambda stream_df: watch.follow(stream_df, searches_df),
    )
    return watch.table.read()
