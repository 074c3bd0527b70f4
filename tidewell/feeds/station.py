"""Moored weather station feed: rows have a station code and a timestamp in one of several formats, but no position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tidewell.feeds.catalog import STATION
from tidewell.functions.point_text import format_wkt_point
from tidewell.functions.text import parse_number
from tidewell.functions.times import timestamp_from_text
from tidewell.operators.dedupe import first_per_key
from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.operators.projection import fence
from tidewell.schema import INPUT_TABLES
from tidewell.session import create_local_dataframe

# Parsed rows that match on these columns produce the same signal key.
IDENTITY = ["station_code", "timestamp"]

# Code, position and name of the station assumed for all files when no station table is provided.
DEFAULT_STATION = (
    "NOAA_51001",
    23.445,
    -162.279,
    "NOAA NDBC Station 51001 - NW Hawaii (23.445N, 162.279W)",
)


def default_stations(spark: SparkSession) -> DataFrame:
    """Return a station table containing only ``DEFAULT_STATION``."""
    return create_local_dataframe(spark, [DEFAULT_STATION], INPUT_TABLES["stations"])


def prepare_station_lookup(stations: DataFrame | SizedTable) -> SizedTable:
    """Prepare the station lookup table for reuse across joins."""
    return (
        stations
        if isinstance(stations, SizedTable)
        else sized(stations.withColumn("geom", format_wkt_point()))
    )


def parse(
    raw_df: DataFrame, *extra_cols: Column | str, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the timestamp and value of each raw row. Unparseable fields become null."""
    parsed_df = raw_df.select(
        *extra_cols,
        "row_no",
        "station_code",
        timestamp_from_text("timestamp", formats).alias("timestamp"),
        parse_number("water_temp").alias("normalized_value"),
    )
    return fence(parsed_df, "timestamp")


def join_stations(
    parsed_df: DataFrame, stations: DataFrame | SizedTable, how: str = "inner"
) -> DataFrame:
    """Join parsed rows to their station's position and name on an exact ``station_code`` match."""
    return balanced_join(
        parsed_df,
        prepare_station_lookup(stations),
        ["station_code"],
        how,
        row_id=["row_no"],
    )


def deduplicate_readings(raw_df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse rows and deduplicate by station code and parsed timestamp, keeping the lowest ``row_no``."""
    return first_per_key(
        parse(raw_df, formats=formats).dropna(subset=IDENTITY), IDENTITY
    )


def normalize(
    raw_df: DataFrame, stations: DataFrame | SizedTable, formats: Sequence[str] = ()
) -> DataFrame:
    """Return one signal per known station and timestamp, keeping the first row even if its value is null.

    Positions come from ``stations``. ``formats`` lists additional datetime patterns for supplier-specific timestamps.
    """
    source_id = concat("station_code", lit("_"), col("timestamp").cast("string"))
    return STATION.stamp(
        join_stations(deduplicate_readings(raw_df, formats), stations), source_id
    )
