"""Standalone jobs for each load stage: reading files, validating headers and normalizing a single feed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tidewell.feeds import drifter, files, groundwater, station
from tidewell.feeds.catalog import DRIFTER, GROUNDWATER, STATION, Feed
from tidewell.schema import NORMALIZED
from tidewell.session import new_scratch_path
from tidewell.sources.inputs import read_table
from tidewell.sources.tables import Table

log = logging.getLogger(__name__)


def append_normalized(feed: Feed, signals: DataFrame, table: Table) -> int:
    """Append a feed's signals to a table, then log and return the row count (0 if the feed has no usable rows)."""
    row_count = table.append(signals)
    log.info("%s: %d signals appended to %s", feed.name, row_count, table.folder.path)
    return row_count


def _round_trip_through_table(feed: Feed, signals: DataFrame) -> DataFrame:
    spark = signals.sparkSession
    table = Table(spark, new_scratch_path(spark, feed.name), NORMALIZED)
    append_normalized(feed, signals, table)
    return table.read()


def _read_delivered_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.open_deliveries(read_table(spark, data_dir, "feed_files"))


def normalize_drifting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the drifting-buoy feed into a new table and return its contents."""
    return _round_trip_through_table(
        DRIFTER, drifter.normalize(read_table(spark, data_dir, "drifter_feed"))
    )


def normalize_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the weather station feed into a new table and return its contents."""
    raw_feed = read_table(spark, data_dir, "station_feed")
    stations = read_table(spark, data_dir, "stations")
    return _round_trip_through_table(STATION, station.normalize(raw_feed, stations))


def normalize_groundwater_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the groundwater well feed into a new table and return its contents."""
    return _round_trip_through_table(
        GROUNDWATER, groundwater.normalize(read_table(spark, data_dir, "well_feed"))
    )


def read_buoy_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the delivered buoy files as raw strings, mapping columns by header name."""
    return files.buoy_records(_read_delivered_sheets(spark, data_dir)).drop(
        "station_code"
    )


def read_well_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered well files and unpivot their season columns into long format."""
    return files.well_cells(_read_delivered_sheets(spark, data_dir)).drop(
        "season_suffix"
    )


def file_header_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file has its feed's required columns and at least one record."""
    return files.check_headers(_read_delivered_sheets(spark, data_dir)).drop(
        "file_name", "station_code"
    )
