"""Groundwater feed: wide format, with one row per well and one depth-to-water column per season."""

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, posexplode

from tidewell.feeds.catalog import GROUNDWATER
from tidewell.functions.point_text import format_wkt_point
from tidewell.functions.text import is_present, null_if_missing, parse_number
from tidewell.functions.times import POST_MONSOON_MONTH, PRE_MONSOON_MONTH
from tidewell.operators.dedupe import first_per_key
from tidewell.operators.projection import fence, quoted
from tidewell.schema import POSITION

# Parsed rows that match on these columns produce the same signal keys.
IDENTITY = ["well_id", "latitude", "longitude"]

SEASON_KEYWORD = "monsoon"
MISSING_WELL_ID = "nan"


class Season(NamedTuple):
    """A season's date and the name of its water level column."""

    date: date
    column: str

    @property
    def is_pre_monsoon(self) -> bool:
        return self.date.month == PRE_MONSOON_MONTH


def monsoon_columns(column_names: Sequence[str]) -> list[str]:
    """Return candidate season columns. These may include non-season columns such as annual rainfall."""
    return [name for name in column_names if SEASON_KEYWORD in name.lower()]


def parse_seasons(column_names: Sequence[str]) -> list[Season]:
    """Return the season columns in chronological order. They are detected by name, so new years need no code change."""
    seasons = []
    for column in monsoon_columns(column_names):
        tokens = column.partition("(")[0].strip(" ").lower().split("_")
        month = (
            PRE_MONSOON_MONTH
            if "pre" in tokens[0]
            else POST_MONSOON_MONTH if "post" in tokens[0] else None
        )
        if month and re.fullmatch("(?!0000)[0-9]{4}", tokens[-1]):
            seasons.append(Season(date(int(tokens[-1]), month, 1), column))
    return sorted(seasons, key=lambda season: season.date)


def season_cells(seasons: Sequence[Season]) -> Column:
    """Combine the raw values of the given seasons into an array column named ``cells``."""
    return (
        array(*(quoted(season.column) for season in seasons))
        .cast("array<string>")
        .alias("cells")
    )


def distinct_wells(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``well_id`` and ``extra_cols`` from the first row of each well, skipping rows without an id."""
    wells_df = raw_df.filter(is_present("well_id")).select(
        "well_id", "row_no", *extra_cols
    )
    return first_per_key(wells_df, ["well_id"]).drop("row_no")


def parse(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse each raw row, filling a missing ``well_id`` with a placeholder. Unparseable coordinates become null."""
    parsed_df = raw_df.select(
        *extra_cols,
        "row_no",
        coalesce(null_if_missing("well_id"), lit(MISSING_WELL_ID)).alias("well_id"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
    )
    return fence(parsed_df, *POSITION)


def normalize(raw_df: DataFrame) -> DataFrame:
    """Return one signal per well, position and season, keeping the row with the lowest ``row_no``.

    Dry and unparseable readings produce a signal with a null value. Wells are deduplicated in wide format,
    which shuffles a sixteenth as many rows as deduplicating after the unpivot.
    """
    seasons: dict[tuple[str, date], Season] = {}
    for season in parse_seasons(raw_df.columns):
        seasons.setdefault((re.sub(r"\W", "", season.column), season.date), season)
    suffixes = lit([suffix for suffix, _ in seasons]).cast("array<string>")
    timestamps = lit([day.isoformat() for _, day in seasons]).cast(
        "array<timestamp_ntz>"
    )

    wells_df = first_per_key(
        parse(raw_df, season_cells(list(seasons.values()))).dropna(subset=POSITION),
        IDENTITY,
    )
    cells_df = wells_df.withColumn("geom", format_wkt_point()).select(
        *IDENTITY, "geom", posexplode("cells").alias("at", "cell")
    )
    readings_df = cells_df.withColumns(
        {"timestamp": timestamps[col("at")], "normalized_value": parse_number("cell")}
    )
    return GROUNDWATER.stamp(
        readings_df, concat("well_id", lit("_"), suffixes[col("at")])
    )


def normalize_cells(cells: DataFrame) -> DataFrame:
    """Like ``normalize``, but for long-format input (one row per cell) from files with differing season columns."""
    readings_df = cells.filter(col("season_time").isNotNull())
    parsed_df = parse(
        readings_df,
        "season_suffix",
        col("season_time").alias("timestamp"),
        parse_number("raw_value").alias("normalized_value"),
    )
    keyed_df = parsed_df.dropna(subset=POSITION).withColumn(
        "source_id", concat("well_id", lit("_"), "season_suffix")
    )
    deduped_df = first_per_key(
        keyed_df.drop("well_id", "season_suffix"), ["source_id", "timestamp", *POSITION]
    )
    return GROUNDWATER.stamp(
        deduped_df.withColumn("geom", format_wkt_point()), col("source_id")
    )
