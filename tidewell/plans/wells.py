"""Analyses of the raw well feed. Unlike signals, it has place names and distinguishes dry wells from missing readings.

Wells are deduplicated by ``well_id``, keeping the first row.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    rank,
    row_number,
    trim,
    try_divide,
    when,
)

from tidewell.feeds.groundwater import distinct_wells, season_cells, parse_seasons
from tidewell.functions.text import is_dry, parse_number
from tidewell.functions.values import round_decimal
from tidewell.operators.ordered import exact_median
from tidewell.operators.projection import quoted
from tidewell.sources.inputs import read_table


def unpivot_well_seasons(well_feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to one row per well and ``season``, with the measured ``level`` (if any) and a ``dry`` flag.

    ``place`` is the season's chronological index, and ``is_pre`` marks pre-monsoon seasons.
    """
    seasons = parse_seasons(well_feed.columns)
    names = lit([season.column for season in seasons]).cast("array<string>")
    pre_monsoon = lit([season.is_pre_monsoon for season in seasons]).cast(
        "array<boolean>"
    )
    wells = distinct_wells(well_feed, *extra_cols, season_cells(seasons))
    cells = wells.select(
        "well_id", *extra_cols, posexplode("cells").alias("place", "cell")
    )
    idx = col("place")
    parsed = {
        "season": names[idx],
        "is_pre": pre_monsoon[idx],
        "level": parse_number("cell"),
        "dry": is_dry("cell"),
    }
    return cells.withColumns(parsed).drop("cell")


def compute_dry_well_rates(well_feed: DataFrame) -> DataFrame:
    """Count measured, dry and unrecorded wells per state and season, and compute the dry share of recorded wells."""
    measured_count = count("level")
    dry_count = count_if("dry")
    return (
        unpivot_well_seasons(well_feed, "state_name")
        .fillna("", "state_name")
        .groupBy("state_name", "season")
        .agg(
            measured_count.alias("measured_count"),
            dry_count.alias("dry_count"),
            (count("*") - measured_count - dry_count).alias("missing_count"),
            try_divide(dry_count, dry_count + measured_count).alias("dry_share"),
        )
    )


def find_dry_spells(well_feed: DataFrame, min_seasons: int = 2) -> DataFrame:
    """Find runs of at least ``min_seasons`` dry seasons per well, flagging those with a later water level reading."""
    window = Window.partitionBy("well_id")
    season_idx = col("place")
    return (
        unpivot_well_seasons(well_feed)
        .withColumn(
            "last_measured",
            F.max(when(col("level").isNotNull(), season_idx).otherwise(-1)).over(
                window
            ),
        )
        .filter("dry")
        .withColumn("spell", season_idx - row_number().over(window.orderBy(season_idx)))
        .groupBy("well_id", "spell")
        .agg(
            min_by("season", season_idx).alias("first_season"),
            max_by("season", season_idx).alias("last_season"),
            count("*").alias("season_count"),
            (F.max("last_measured") > F.max(season_idx)).alias("recovered"),
        )
        .filter(col("season_count") >= min_seasons)
        .drop("spell")
    )


def rank_districts_by_depletion(
    well_feed: DataFrame,
    start_season: str = "premonsoon_2015",
    end_season: str = "premonsoon_2022",
) -> DataFrame:
    """Rank each state's districts by median water level decline between two seasons. Ties share a rank.

    Names are trimmed and lowercased so that variants of the same district name are grouped together.
    """
    district_key = ["state_name", "district_name"]
    decline = (
        parse_number(quoted(end_season)) - parse_number(quoted(start_season))
    ).alias("fall")
    wells = distinct_wells(
        well_feed, *(lower(trim(name)).alias(name) for name in district_key), decline
    ).dropna()
    medians = exact_median(wells, district_key, "fall").select(
        *district_key,
        col("count").alias("well_count"),
        round_decimal("median").alias("median_fall")
    )
    rank_window = Window.partitionBy("state_name").orderBy(desc("median_fall"))
    return medians.withColumn("fall_rank", rank().over(rank_window).cast("long"))


def dry_well_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of dry wells per state and season."""
    return compute_dry_well_rates(read_table(spark, data_dir, "well_feed"))


def dry_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells that stayed dry for consecutive seasons."""
    return find_dry_spells(read_table(spark, data_dir, "well_feed"))


def district_depletion_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by water level decline from 2015 to 2022."""
    return rank_districts_by_depletion(read_table(spark, data_dir, "well_feed"))
