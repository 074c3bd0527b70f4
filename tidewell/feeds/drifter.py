"""Drifting buoy feed: rows have separate date parts, an HHMM time, coordinates and ``MM`` for missing measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    hour,
    isnotnull,
    lit,
    minute,
    month,
    year,
)

from tidewell.feeds.catalog import DRIFTER
from tidewell.functions.point_text import format_wkt_point
from tidewell.functions.text import parse_number
from tidewell.functions.times import timestamp_from_parts
from tidewell.operators.dedupe import first_per_key
from tidewell.operators.projection import fence, filter_located

# Parsed rows that match on these columns produce the same signal key.
DEDUP_KEYS = ["timestamp", "latitude", "longitude"]


def parse(raw: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse the timestamp, position and value of each raw row. Unparseable fields become null."""
    parsed_df = raw.select(
        *extra_cols,
        "row_no",
        timestamp_from_parts("year", "month", "day", "time").alias("timestamp"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        parse_number("water_temp").alias("normalized_value"),
    )
    return fence(parsed_df, *DEDUP_KEYS)


def normalize(raw: DataFrame) -> DataFrame:
    """Return signals deduplicated by timestamp and position, keeping the lowest ``row_no`` even if its value is null.

    Rows without a timestamp or position are dropped. Coordinates are not range-checked and values are not imputed.
    """
    deduped_df = first_per_key(parse(raw).dropna(subset=DEDUP_KEYS), DEDUP_KEYS)
    return DRIFTER.stamp(
        deduped_df.withColumn("geom", format_wkt_point()), _source_id()
    )


def parse_valid_fixes(raw: DataFrame) -> DataFrame:
    """Return parsed rows that have a buoy id, a timestamp and a valid position, including duplicates."""
    return filter_located(parse(raw, "buoy_id")).filter(
        isnotnull("buoy_id") & isnotnull("timestamp")
    )


def _source_id() -> Column:
    """Build a source id such as ``DRIFTING_202417_30``.

    Parts are not zero-padded, so ids for 11 January and 1 November collide, but their signal keys never do.
    """
    hhmm = hour("timestamp") * 100 + minute("timestamp")
    date_parts = [
        extract("timestamp").cast("string") for extract in (year, month, dayofmonth)
    ]
    return concat(lit("DRIFTING_"), *date_parts, lit("_"), hhmm.cast("string"))
