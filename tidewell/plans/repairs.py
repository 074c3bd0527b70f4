"""Data quality checks for errors that pass every constraint and reach the analyses, with suggested repairs.

These checks do not modify data. Their results can be sent to suppliers or used to stage corrections.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    isnotnull,
    isnull,
    last,
    log10,
    row_number,
    struct,
    try_divide,
    when,
)

from tidewell.functions.times import month_start, seconds_between
from tidewell.functions.values import is_finite, is_valid_position
from tidewell.operators.geodesic import with_distance
from tidewell.operators.joins import balanced_join, prefilter_by_key_hash, sized
from tidewell.operators.ordered import CHUNK_COLUMN, apply_bounded_window
from tidewell.plans.drifters import MAX_SPEED, link_adjacent_fixes
from tidewell.plans.grids import CELL_COLUMNS, grid_cell_indexes
from tidewell.plans.wells import unpivot_well_seasons
from tidewell.schema import POSITION
from tidewell.sources.inputs import read_signals, read_table


def position_repairs(
    signals: DataFrame, cell_degrees: float = 4.0, min_ratio: int = 10
) -> DataFrame:
    """Return signals with an incorrect position, with the ``problem`` and the repaired position if it can be inferred.

    - ``placeholder``: exactly (0, 0), a sentinel for an unknown position.
    - ``swapped``: swapping the coordinates gives a cell with at least ``min_ratio`` times as many signals of that type.
    - ``unwrapped``: the longitude uses the 0 to 360 convention.
    - ``impossible``: any other invalid position.
    """
    latitude, longitude = map(col, POSITION)
    has_cell = is_finite(latitude) & is_finite(longitude)
    join_keys = ["feature_type", *CELL_COLUMNS]
    cell_counts = (
        signals.filter(has_cell)
        .groupBy("feature_type", *grid_cell_indexes(cell_degrees))
        .count()
    )
    mirror_counts = cell_counts.toDF(
        "feature_type", *reversed(CELL_COLUMNS), "mirror_count"
    )
    suspect_cells = cell_counts.join(mirror_counts, join_keys).filter(
        col("mirror_count") >= min_ratio * col("count")
    )

    signal_cells = signals.select(
        "signal_id", "feature_type", *POSITION, *grid_cell_indexes(cell_degrees)
    )
    problem = (
        when((latitude == 0) & (longitude == 0), "placeholder")
        .when(
            has_cell
            & isnotnull("mirror_count")
            & is_valid_position(longitude, latitude),
            "swapped",
        )
        .when(is_valid_position(), None)
        .when(is_valid_position(latitude, longitude - 180), "unwrapped")
        .otherwise("impossible")
    )
    is_swapped = col("problem") == "swapped"
    is_unwrapped = col("problem") == "unwrapped"
    return (
        balanced_join(
            signal_cells, suspect_cells, join_keys, "left", row_id=["signal_id"]
        )
        .select("signal_id", *POSITION, problem.alias("problem"))
        .filter(isnotnull("problem"))
        .withColumn(
            "repaired_latitude",
            when(is_swapped, longitude).when(is_unwrapped, latitude),
        )
        .withColumn(
            "repaired_longitude",
            when(is_swapped, latitude).when(is_unwrapped, longitude - 360),
        )
    )


def unnamed_repeats(signals: DataFrame) -> DataFrame:
    """Return signals with a null ``source_id`` that duplicate another signal's timestamp, position, type and value.

    Nulls never compare equal, so these rows pass the unique key check and are double-counted in every statistic.
    ``original_id`` is the lowest signal id among the duplicates that have a source id, or the lowest overall if none do.
    """
    reading = struct("timestamp", *POSITION, "feature_type", "normalized_value").alias(
        "reading"
    )
    keyed_signals = signals.select(
        reading, isnull("source_id").alias("unnamed"), "signal_id"
    )
    missing_source_id = sized(keyed_signals.filter("unnamed"))
    originals = (
        prefilter_by_key_hash(keyed_signals, missing_source_id, ["reading"])
        .groupBy("reading")
        .agg(
            coalesce(
                F.min(when(~col("unnamed"), col("signal_id"))), F.min("signal_id")
            ).alias("original_id")
        )
    )
    matched = balanced_join(
        missing_source_id.rows, originals, ["reading"], row_id=["signal_id"]
    )
    return matched.filter("signal_id != original_id").select(
        "signal_id", "original_id", "reading.*"
    )


def decimal_slips(
    well_feed: DataFrame, tolerance: float = 0.25, min_levels: int = 4
) -> DataFrame:
    """Return well levels whose decimal point appears to be shifted by one or two ``places``.

    The repaired level must be within a relative ``tolerance`` of ``usual_level``, the well's pre- or post-monsoon median.
    """
    season_window = Window.partitionBy("well_id", "is_pre")
    level = col("level")
    median = col("usual_level")
    return (
        unpivot_well_seasons(well_feed)
        .filter(level > 0)
        .withColumn(
            "usual_level",
            when(
                count("*").over(season_window) >= min_levels,
                F.median(level).over(season_window),
            ),
        )
        .select(
            "well_id",
            "season",
            level,
            median,
            floor(log10(level / median) + 0.5).alias("places"),
        )
        .withColumn("repaired_level", try_divide(level, F.pow(10, "places")))
        .filter(
            col("places").isin(-2, -1, 1, 2)
            & (F.abs(col("repaired_level") - median) <= tolerance * median)
        )
    )


def track_jumps(
    drifter_feed: DataFrame, max_speed: float = MAX_SPEED, max_run: int = 6
) -> DataFrame:
    """Return buoy fixes whose inbound and outbound speeds exceed ``max_speed``, with both speeds in m/s.

    A run of up to ``max_run`` fixes between two such jumps is flagged as a whole if removing it gives a plausible speed.
    A longer run is treated as a relocation of the buoy.
    """

    def with_adjacent_jumps(df: DataFrame, partition_keys: list[str]) -> DataFrame:
        track_window = Window.partitionBy(*partition_keys).orderBy("timestamp")
        jump = when(
            col("speed") > max_speed,
            struct("place", "speed", "before", "timestamp", *POSITION),
        )
        return df.withColumn("place", row_number().over(track_window)).withColumns(
            {
                "away": last(jump, ignorenulls=True).over(
                    track_window.rowsBetween(1 - max_run, 0)
                ),
                "back": first(jump, ignorenulls=True).over(
                    track_window.rowsBetween(1, max_run)
                ),
            }
        )

    fixes = with_distance(
        link_adjacent_fixes(drifter_feed, "before"),
        _position_columns("before"),
        tuple(POSITION),
        "metres",
    )
    speed = col("metres") / seconds_between("before.timestamp", "timestamp")
    by_month = fixes.withColumns({"speed": speed, CHUNK_COLUMN: month_start()})
    run_length = col("back.place") - col("away.place")
    runs = apply_bounded_window(
        by_month, ["buoy_id"], ["timestamp"], max_run, with_adjacent_jumps
    ).filter(run_length <= max_run)
    candidates = with_distance(
        runs, _position_columns("away.before"), _position_columns("back"), "bridge"
    )
    is_plausible_gap = col("bridge") <= max_speed * seconds_between(
        "away.before.timestamp", "back.timestamp"
    )
    speeds = col("away.speed").alias("speed_in"), col("back.speed").alias("speed_out")
    return candidates.filter((run_length == 1) | is_plausible_gap).select(
        "buoy_id", "row_no", "timestamp", *POSITION, *speeds
    )


def _position_columns(struct_name: str) -> tuple[str, str]:
    return f"{struct_name}.latitude", f"{struct_name}.longitude"


def position_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored signals with incorrect positions."""
    return position_repairs(read_signals(spark, data_dir))


def unnamed_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored duplicates that passed the unique key check because of a null ``source_id``."""
    return unnamed_repeats(read_signals(spark, data_dir))


def decimal_slips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well levels with a misplaced decimal point."""
    return decimal_slips(read_table(spark, data_dir, "well_feed"))


def track_jumps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position outliers in drifting-buoy tracks."""
    return track_jumps(read_table(spark, data_dir, "drifter_feed"))
