"""Trajectory analyses of drifting buoys. Signals have no buoy id, so these analyses read the raw feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    lit,
    max_by,
    min_by,
    sin,
    struct,
)

from tidewell.feeds import drifter
from tidewell.functions.times import SECONDS_PER_HOUR, month_start, seconds_between
from tidewell.functions.values import grid_index
from tidewell.operators.dedupe import first_per_key
from tidewell.operators.geodesic import with_distance
from tidewell.operators.ordered import CHUNK_COLUMN, with_adjacent_values
from tidewell.schema import POSITION
from tidewell.sources.inputs import read_table

# Maximum plausible drift speed, in metres per second.
MAX_SPEED = 3.0


def link_adjacent_fixes(
    drifter_feed: DataFrame, previous: str, following: str | None = None
) -> DataFrame:
    """Return each position fix with the buoy's ``previous`` fix and, optionally, its ``following`` fix.

    Rows are deduplicated by buoy and timestamp, keeping the first. Timestamps have minute resolution, so chunking by
    buoy and month bounds the chunk size.
    """
    fixes = first_per_key(
        drifter.parse_valid_fixes(drifter_feed).drop("normalized_value"),
        ["buoy_id", "timestamp"],
    )
    by_month = fixes.withColumn(CHUNK_COLUMN, month_start())
    fix = struct("row_no", "timestamp", *POSITION)
    return with_adjacent_values(
        by_month, ["buoy_id"], ["timestamp"], fix, previous, following
    )


def compute_legs(drifter_feed: DataFrame, exact_up_to: float = math.inf) -> DataFrame:
    """Return each fix with the ``start``, ``metres``, ``seconds``, ``speed`` and ``bearing`` of any incoming leg."""
    linked_fixes = link_adjacent_fixes(drifter_feed, previous="start").drop("row_no")
    endpoints = ("start.latitude", "start.longitude"), ("latitude", "longitude")
    return (
        with_distance(linked_fixes, *endpoints, "metres", "bearing", exact_up_to)
        .withColumn("seconds", seconds_between("start.timestamp", "timestamp"))
        .withColumn("speed", col("metres") / col("seconds"))
    )


def drifter_tracks(drifter_feed: DataFrame) -> DataFrame:
    """Compute each buoy's path length, net displacement and maximum speed in metres per second."""
    tracks = (
        compute_legs(drifter_feed)
        .groupBy("buoy_id")
        .agg(
            count("*").alias("fix_count"),
            F.min("timestamp").alias("first_fix"),
            F.max("timestamp").alias("last_fix"),
            coalesce(F.sum("metres"), lit(0.0)).alias("path_m"),
            F.max("speed").alias("max_speed"),
            *(min_by(name, "timestamp").alias(f"from_{name}") for name in POSITION),
            *(max_by(name, "timestamp").alias(f"to_{name}") for name in POSITION),
        )
    )
    with_displacement = with_distance(
        tracks,
        ("from_latitude", "from_longitude"),
        ("to_latitude", "to_longitude"),
        "displacement_m",
    )
    return with_displacement.select(
        "buoy_id",
        "fix_count",
        "first_fix",
        "last_fix",
        "path_m",
        "displacement_m",
        "max_speed",
    )


def surface_currents(
    drifter_feed: DataFrame, max_hours: float = 6, max_speed: float = MAX_SPEED
) -> DataFrame:
    """Compute the mean drift velocity, in metres per second, of the legs starting in each one-degree grid cell.

    Excludes legs longer than ``max_hours``, which smooth out the current, and legs faster than ``max_speed``, which
    indicate position errors.
    """
    speed = col("speed")
    max_seconds = max_hours * SECONDS_PER_HOUR
    return (
        compute_legs(drifter_feed, exact_up_to=max_seconds * max_speed)
        .filter((col("seconds") <= max_seconds) & (speed <= max_speed))
        .groupBy(
            grid_index("start.latitude").alias("lat_grid"),
            grid_index("start.longitude").alias("lon_grid"),
        )
        .agg(
            count("*").alias("leg_count"),
            avg(speed).alias("avg_speed"),
            avg(speed * sin("bearing")).alias("east_speed"),
            avg(speed * cos("bearing")).alias("north_speed"),
        )
    )


def drifter_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the track of each drifting buoy."""
    return drifter_tracks(read_table(spark, data_dir, "drifter_feed"))


def surface_currents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the surface current in each grid cell."""
    return surface_currents(read_table(spark, data_dir, "drifter_feed"))
