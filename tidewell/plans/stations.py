"""Time series analyses for moored stations. A station is identified by its latitude and longitude.

Signals can be heavily skewed toward one station. Most analyses therefore aggregate to one row per station and date
before applying window functions; the one that needs every reading processes them in chunks.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    lag,
    lead,
    row_number,
    sin,
    stddev_pop,
    unix_date,
    when,
)

from tidewell.functions.times import (
    SECONDS_PER_HOUR,
    calendar_date,
    epoch_seconds,
    seconds_between,
)
from tidewell.functions.values import round_decimal
from tidewell.operators.ordered import partition_into_chunks, apply_bounded_window
from tidewell.operators.projection import filter_located, readings
from tidewell.schema import POSITION, STATION_READING
from tidewell.sources.inputs import read_signals

DAYS_PER_YEAR = 365.25


def compute_station_daily_stats(signals: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum per station for each date with readings."""
    return (
        readings(signals, STATION_READING)
        .groupBy(*POSITION, calendar_date().alias("date"))
        .agg(
            count("*").alias("reading_count"),
            avg("normalized_value").alias("avg_value"),
            F.min("normalized_value").alias("min_value"),
            F.max("normalized_value").alias("max_value"),
        )
    )


def compute_station_daily_rolling(
    signals: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute daily station stats with a rolling mean over ``window_days`` calendar days, weighting dates equally."""
    rolling_window = (
        Window.partitionBy(*POSITION)
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return compute_station_daily_stats(signals).withColumns(
        {
            "rolling_days": count("*").over(rolling_window),
            "rolling_avg": avg("avg_value").over(rolling_window),
        }
    )


def find_reporting_gaps(signals: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` between a station's reports. Reports without a value still count.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last report are compared.
    """
    time_bucket = floor(epoch_seconds() / (threshold_hours * SECONDS_PER_HOUR))
    bucket_bounds = (
        filter_located(signals, STATION_READING)
        .groupBy(*POSITION, time_bucket.alias("slot"))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    previous_report_time = lag("last").over(
        Window.partitionBy(*POSITION).orderBy("slot")
    )
    return (
        bucket_bounds.select(
            *POSITION,
            previous_report_time.alias("gap_start"),
            col("first").alias("gap_end")
        )
        .withColumn(
            "gap_hours", seconds_between("gap_start", "gap_end") / SECONDS_PER_HOUR
        )
        .filter(col("gap_hours") > threshold_hours)
    )


def flag_sensor_quality(
    signals: DataFrame, max_delta: float = 2.25, min_stuck_run: int = 12
) -> DataFrame:
    """Return the readings flagged as ``spike`` or ``stuck``.

    A spike is more than ``max_delta`` above both adjacent readings, or below both. A stuck reading belongs to a run of
    at least ``min_stuck_run`` identical values.
    """
    order_by = ["timestamp", "signal_id"]
    value = col("normalized_value")

    def add_quality_flag(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        rise, fall = col("rise"), col("fall")
        deltas = {
            "rise": value - lag(value).over(window),
            "fall": value - lead(value).over(window),
        }
        runs = df.withColumns(deltas).withColumn(
            "run", count_if(rise != 0).over(window)
        )
        is_spike = ((rise > max_delta) & (fall > max_delta)) | (
            (rise < -max_delta) & (fall < -max_delta)
        )
        is_stuck = (
            count("*").over(Window.partitionBy(*partition_cols, "run")) >= min_stuck_run
        )
        return runs.withColumn("flag", when(is_spike, "spike").when(is_stuck, "stuck"))

    chunks = partition_into_chunks(
        readings(signals, STATION_READING).select(*POSITION, *order_by, value),
        POSITION,
        order_by,
    )
    flagged = apply_bounded_window(
        chunks, POSITION, order_by, max(min_stuck_run - 1, 1), add_quality_flag
    )
    return flagged.filter(col("flag").isNotNull()).select(
        "signal_id", "timestamp", value, "flag"
    )


def find_warm_spells(
    signals: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates above the given percentile of the station's daily means."""
    window = Window.partitionBy(*POSITION)
    mean = col("mean")
    daily = compute_station_daily_stats(signals).select(
        *POSITION, "date", round_decimal("avg_value", 6).alias("mean")
    )
    reaches_percentile = 100 * row_number().over(
        window.orderBy(mean)
    ) >= percentile * count("*").over(window)
    return (
        daily.withColumn("high", reaches_percentile)
        .withColumn("threshold", F.min(when(col("high"), mean)).over(window))
        .filter(mean > col("threshold"))
        .withColumn(
            "spell", unix_date("date") - row_number().over(window.orderBy("date"))
        )
        .groupBy(*POSITION, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("day_count"),
            F.max("threshold").alias("threshold"),
            F.max(mean).alias("peak_value"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )


def fit_station_seasonal_model(signals: DataFrame, min_months: int = 4) -> DataFrame:
    """Fit ``mean_level + sin_weight * sin(x) + cos_weight * cos(x)`` to each station's daily means by least squares.

    ``x`` increases by ``2 * pi`` per year from 1970-01-01. Stations with data in fewer than ``min_months`` distinct
    months of the year are excluded because they cover too little of the cycle for a reliable fit.
    """
    window = Window.partitionBy(*POSITION)
    angle = unix_date("date") * (2 * math.pi / DAYS_PER_YEAR)
    distinct_month_count = bit_count(
        bit_or(expr("shiftleft(1, month(date))")).over(window)
    )
    daily = (
        compute_station_daily_stats(signals)
        .withColumns(
            {
                "y": col("avg_value"),
                "s": sin(angle),
                "c": cos(angle),
                "months": distinct_month_count,
            }
        )
        .filter(col("months") >= min_months)
    )
    covariances = {
        a + b: covar_pop(a, b).over(window)
        for a, b in combinations_with_replacement("ysc", 2)
    }
    fitted = daily.withColumns(covariances).withColumns(
        {
            "sin_weight": expr("try_divide(ys * cc - yc * sc, ss * cc - sc * sc)"),
            "cos_weight": expr("try_divide(yc * ss - ys * sc, ss * cc - sc * sc)"),
        }
    )
    deseasonalized = expr("y - sin_weight * s - cos_weight * c")
    return fitted.groupBy(*POSITION).agg(
        count("*").alias("day_count"),
        avg(deseasonalized).alias("mean_level"),
        F.max("sin_weight").alias("sin_weight"),
        F.max("cos_weight").alias("cos_weight"),
        stddev_pop(deseasonalized).alias("rmse"),
    )


def station_daily_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily temperature stats and 30-day rolling mean."""
    return compute_station_daily_rolling(read_signals(spark, data_dir))


def reporting_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station outages longer than 24 hours."""
    return find_reporting_gaps(read_signals(spark, data_dir))


def sensor_quality_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and stuck sensor readings."""
    return flag_sensor_quality(read_signals(spark, data_dir))


def warm_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unusually warm days."""
    return find_warm_spells(read_signals(spark, data_dir))


def station_seasonal_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual temperature cycle."""
    return fit_station_seasonal_model(read_signals(spark, data_dir))
