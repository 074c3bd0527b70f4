"""Data quality audits of the raw feeds: which rows a load rejects, why, and what suppliers should fix."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    min_by,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import BooleanType

from tidewell.feeds import drifter, groundwater, station
from tidewell.feeds.catalog import DRIFTER, GROUNDWATER, STATION
from tidewell.feeds.raw import RawFeeds
from tidewell.functions.text import (
    is_present,
    lower_ascii,
    null_if_missing,
    parse_number,
)
from tidewell.operators.geodesic import with_distance
from tidewell.operators.joins import balanced_join
from tidewell.operators.projection import filter_located, quoted
from tidewell.schema import LONG, POSITION, TEXT, columns
from tidewell.session import create_local_dataframe, new_scratch_path, run_concurrently
from tidewell.sources.inputs import read_table, get_table_path
from tidewell.sources.tables import Table


@dataclass(frozen=True)
class _ParsedFeed:
    """All parsed rows of a feed, with their ``raw`` values and a ``fault`` column that is null for valid rows."""

    name: str
    rows: DataFrame
    identity: list[str]
    value_columns: list[str]
    candidates_per_row: int


def _parse_feeds(feeds: RawFeeds) -> list[_ParsedFeed]:
    raw = struct("*").alias("raw")
    position_error = when(isnull("latitude") | isnull("longitude"), "no_position")
    buoy_error = when(isnull("timestamp"), "no_timestamp").otherwise(position_error)
    drifter_df = drifter.parse(feeds.drifter_feed, raw).withColumn("fault", buoy_error)
    station_df = station.join_stations(
        station.parse(feeds.station_feed, raw), feeds.stations, "left"
    )
    well_df = groundwater.parse(feeds.well_feed, raw).withColumn(
        "fault", position_error
    )
    season_columns = [
        season.column for season in groundwater.parse_seasons(feeds.well_feed.columns)
    ]
    candidates_per_well = len(groundwater.monsoon_columns(feeds.well_feed.columns))
    return [
        _ParsedFeed(DRIFTER.name, drifter_df, drifter.DEDUP_KEYS, ["water_temp"], 1),
        _ParsedFeed(
            STATION.name,
            station_df.withColumn("fault", buoy_error),
            station.IDENTITY,
            ["water_temp"],
            1,
        ),
        _ParsedFeed(
            GROUNDWATER.name,
            well_df,
            groundwater.IDENTITY,
            season_columns,
            candidates_per_well,
        ),
    ]


def load_audit(feeds: RawFeeds) -> DataFrame:
    """Count each feed's candidate signals by outcome: missing timestamp, missing position, duplicate or valid.

    A buoy row yields one candidate. A well row yields one per monsoon column, but validation and deduplication apply
    to the whole row, so its candidates are counted without unpivoting.
    """
    return reduce(DataFrame.unionByName, map(_audit_feed, _parse_feeds(feeds)))


def _audit_feed(feed: _ParsedFeed) -> DataFrame:
    raw_values = array(*(f"raw.{quoted(name)}" for name in feed.value_columns)).cast(
        "array<string>"
    )
    null_count = size(F.filter(raw_values, lambda cell: parse_number(cell).isNull()))
    key_counts_df = feed.rows.groupBy("fault", *feed.identity).agg(
        F.count("*").alias("rows"), min_by(null_count, "row_no").alias("blanks")
    )

    def sum_for_fault(value: Column, fault: str | None) -> Column:
        return coalesce(F.sum(when(col("fault").eqNullSafe(fault), value)), lit(0))

    row_count = col("rows")
    num_values = len(feed.value_columns)
    num_candidates = feed.candidates_per_row
    rows_read = coalesce(F.sum(row_count), lit(0))
    return key_counts_df.agg(
        lit(feed.name).alias("feed"),
        rows_read.alias("rows_read"),
        (rows_read * num_candidates).alias("candidates"),
        (
            sum_for_fault(row_count, "no_timestamp")
            + sum_for_fault(row_count, None) * (num_candidates - num_values)
        ).alias("no_timestamp"),
        (sum_for_fault(row_count, "no_position") * num_candidates).alias("no_position"),
        (sum_for_fault(row_count - 1, None) * num_values).alias("duplicates"),
        sum_for_fault(lit(num_values), None).alias("signals"),
        sum_for_fault(col("blanks"), None).alias("null_values"),
    )


def quarantine_rejected_rows(feeds: RawFeeds, output_dir: str) -> DataFrame:
    """Write each feed's rejected rows, with their raw values and ``reason``, to a table under ``output_dir``.

    Returns the rejected rows of all feeds. For duplicates, ``kept_row_no`` identifies the retained row.
    """
    spark = feeds.stations.sparkSession

    def quarantine_feed(feed: _ParsedFeed) -> DataFrame:
        rejected_df = _get_rejected_rows(feed)
        table = Table(spark, f"{output_dir}/{feed.name}", rejected_df.schema)
        table.replace(rejected_df)
        return table.read().select(
            lit(feed.name).alias("feed"), "row_no", "reason", "kept_row_no"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, quarantine_feed, _parse_feeds(feeds)),
    )


def _get_rejected_rows(feed: _ParsedFeed) -> DataFrame:
    duplicate_keys_df = (
        feed.rows.filter("fault IS NULL")
        .groupBy(*feed.identity)
        .agg(F.min("row_no").alias("kept_row_no"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    reason = coalesce("fault", when(col("row_no") > col("kept_row_no"), "duplicate"))
    joined_df = balanced_join(
        feed.rows, duplicate_keys_df, feed.identity, "left", row_id=["row_no"]
    )
    return joined_df.select("raw.*", reason.alias("reason"), "kept_row_no").filter(
        "reason IS NOT NULL"
    )


def value_marker_census(
    drifter_feed: DataFrame, station_feed: DataFrame, well_feed: DataFrame
) -> DataFrame:
    """Return the non-numeric measurement values that parse to null, with their count and first row per feed."""
    cells_by_feed = [
        (DRIFTER, drifter_feed, array("water_temp")),
        (STATION, station_feed, array("water_temp")),
        (
            GROUNDWATER,
            well_feed,
            groundwater.season_cells(groundwater.parse_seasons(well_feed.columns)),
        ),
    ]
    cell_dfs = [
        raw_df.select(
            lit(feed.name).alias("feed"), "row_no", explode(row_cells).alias("cell")
        )
        for feed, raw_df, row_cells in cells_by_feed
    ]
    marker = coalesce(lower_ascii(trim("cell")), lit(""))
    return (
        reduce(DataFrame.unionByName, cell_dfs)
        .filter(parse_number("cell").isNull())
        .groupBy("feed", marker.alias("marker"))
        .agg(F.count("*").alias("cell_count"), F.min("row_no").alias("first_row_no"))
    )


def well_position_conflicts(well_feed: DataFrame) -> DataFrame:
    """Find well IDs with multiple valid positions. A load would store these wells once per position."""
    wells_df = filter_located(
        groundwater.parse(well_feed.filter(is_present("well_id")))
    )
    positions_df = wells_df.groupBy("well_id", *POSITION).agg(
        F.count("*").alias("rows"), F.min("row_no").alias("row_no")
    )
    conflicts_df = (
        positions_df.groupBy("well_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("position_count"),
            F.min("row_no").alias("first_row_no"),
            *(min_by(name, "row_no").alias(f"first_{name}") for name in POSITION),
        )
        .filter("position_count > 1")
    )
    joined_df = balanced_join(wells_df, conflicts_df, ["well_id"], row_id=["row_no"])
    return (
        with_distance(
            joined_df, ("first_latitude", "first_longitude"), ("latitude", "longitude")
        )
        .groupBy("well_id", "row_count", "position_count", "first_row_no")
        .agg(F.max("distance_m").alias("max_offset_m"))
    )


def count_non_missing(feed: DataFrame) -> dict[str, int]:
    """Count the values in each column that are neither null nor a missing-value marker."""
    values = [
        null_if_missing(quoted(name)) if dtype == "string" else col(quoted(name))
        for name, dtype in feed.dtypes
    ]
    return dict(zip(feed.columns, feed.agg(*map(F.count, values)).first()))


def drop_empty_columns(feed: DataFrame, output: Table) -> DataFrame:
    """Write the feed to ``output`` without its empty columns, and return each column's non-missing count."""
    counts = count_non_missing(feed)
    non_empty_columns = [quoted(name) for name, count in counts.items() if count]
    # Parquet cannot store a table without columns, so keep the original schema if every column is empty.
    output.replace(feed.select(*non_empty_columns) if non_empty_columns else feed)
    column_stats = [(name, count, count > 0) for name, count in counts.items()]
    return create_local_dataframe(
        feed.sparkSession,
        column_stats,
        columns(column_name=TEXT, present_count=LONG, kept=BooleanType()),
    )


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's candidate signals by load outcome."""
    return load_audit(RawFeeds.read(spark, data_dir))


def rejected_feed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list every raw row that produces no signal."""
    return quarantine_rejected_rows(
        RawFeeds.read(spark, data_dir), new_scratch_path(spark, "rejected-rows")
    )


def value_marker_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-numeric placeholders in each feed's measurement columns."""
    table_names = ("drifter_feed", "station_feed", "well_feed")
    return value_marker_census(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def well_position_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells that are listed at more than one position."""
    return well_position_conflicts(read_table(spark, data_dir, "well_feed"))


def drop_empty_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station feed, whatever its schema, without empty columns; return each column's non-missing count."""
    feed = spark.read.parquet(get_table_path(data_dir, "station_feed"))
    return drop_empty_columns(
        feed, Table(spark, new_scratch_path(spark, "station-feed"))
    )
