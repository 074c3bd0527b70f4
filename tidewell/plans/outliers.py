"""Outlier detection using per-group baselines instead of a single global mean."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    element_at,
    floor,
    greatest,
    stddev_pop,
    stddev_samp,
    transform,
    try_divide,
    var_pop,
    when,
)

from tidewell.functions.values import bounded_mean, is_finite
from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.operators.projection import filter_measured, readings
from tidewell.plans.grids import CELL_COLUMNS, grid_cell_indexes
from tidewell.sources.inputs import read_signals

BINS = 2**17

_VALUE_COLUMN = "normalized_value"
_CLIPS_TYPE = "array<struct<mean: double, deviation: double>>"
_CLIP_STATE_SCHEMA = (
    f"feature_type string, low double, high double, open boolean, clips {_CLIPS_TYPE}"
)


def seasonal_anomalies(signals: DataFrame, deviations: float = 2.0) -> DataFrame:
    """Return readings with |z-score| above ``deviations`` for their feature type, one-degree cell and month of year."""
    group_keys = ["feature_type", *CELL_COLUMNS, "month"]
    month = F.month("timestamp").alias("month")
    gridded_readings = readings(signals).select(
        "signal_id", "feature_type", _VALUE_COLUMN, *grid_cell_indexes(), month
    )
    # Floating-point error from merging partial aggregates can give identical values a tiny nonzero stddev.
    stddev = when(
        F.min(_VALUE_COLUMN) < F.max(_VALUE_COLUMN), stddev_samp(_VALUE_COLUMN)
    )
    baselines = (
        gridded_readings.groupBy(*group_keys)
        .agg(avg(_VALUE_COLUMN).alias("baseline_mean"), stddev.alias("baseline_stddev"))
        .where(is_finite("baseline_stddev") & (col("baseline_stddev") > 0))
    )
    return (
        balanced_join(gridded_readings, baselines, group_keys, row_id=["signal_id"])
        .select(
            "signal_id",
            "feature_type",
            _VALUE_COLUMN,
            "baseline_mean",
            "baseline_stddev",
        )
        .withColumn(
            "z_score",
            (col(_VALUE_COLUMN) - col("baseline_mean")) / col("baseline_stddev"),
        )
        .where(F.abs("z_score") > deviations)
    )


def iterated_anomalies(
    signals: DataFrame, deviations: float = 3.0, bins: int = BINS
) -> DataFrame:
    """Apply sigma clipping per feature type, removing values with |z-score| above ``deviations`` until convergence.

    Returns each removed signal with the iteration that removed it (``round_no``) and its ``z_score`` in that iteration.

    Each scan aggregates a type's remaining values into at most ``bins`` histogram bins. Iterations are computed exactly
    on the histogram until a clipping bound splits a bin. Sensors have a fixed resolution, so one scan usually suffices.
    """
    measurements = filter_measured(signals).select(
        "signal_id", "feature_type", _VALUE_COLUMN
    )
    # Mark a feature type ``open`` if any value is near or beyond the initial bounds. The rest have already converged.
    max_deviation = greatest(
        F.max(_VALUE_COLUMN) - avg(_VALUE_COLUMN),
        avg(_VALUE_COLUMN) - F.min(_VALUE_COLUMN),
    )
    initial_state = measurements.groupBy("feature_type").agg(
        F.min(_VALUE_COLUMN).alias("low"),
        F.max(_VALUE_COLUMN).alias("high"),
        (max_deviation > 0.99 * deviations * stddev_pop(_VALUE_COLUMN)).alias("open"),
        array().cast(_CLIPS_TYPE).alias("clips"),
    )
    state = sized(initial_state, open=count_if("open"))
    while state.stats["open"]:
        state = sized(
            _advance_clip_state(measurements, state, deviations, bins),
            open=count_if("open"),
        )

    value = col(_VALUE_COLUMN)

    def is_clipped(clip_stats: Column) -> Column:
        return ~value.between(
            clip_stats.mean - deviations * clip_stats.deviation,
            clip_stats.mean + deviations * clip_stats.deviation,
        )

    clip_stats = element_at("clips", col("round_no").cast("int"))
    return (
        balanced_join(measurements, state, ["feature_type"], row_id=["signal_id"])
        .where(~value.between(col("low"), col("high")))
        .withColumn("round_no", array_position(transform("clips", is_clipped), True))
        .select(
            *measurements.columns,
            "round_no",
            ((value - clip_stats.mean) / clip_stats.deviation).alias("z_score"),
        )
    )


def _advance_clip_state(
    measurements: DataFrame, state: SizedTable, deviations: float, bins: int
) -> DataFrame:
    """Return each feature type's next state: remaining value range, ``open`` (unconverged) flag and clip history."""
    value = col(_VALUE_COLUMN)
    low = col("low")
    high = col("high")
    state_updates = (
        balanced_join(measurements, state, ["feature_type"], row_id=["signal_id"])
        .where(col("open") & value.between(low, high))
        .groupBy(
            "feature_type",
            floor(try_divide(value - low, high - low) * (bins - 1)).alias("bin"),
        )
        .agg(
            count("*").alias("weight"),
            bounded_mean(value).alias("centre"),
            var_pop(value).alias("variance"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        .groupBy("feature_type")
        .applyInPandas(_make_bin_clipper(deviations), _CLIP_STATE_SCHEMA)
    )
    history = state.rows.select("feature_type", col("clips").alias("earlier"))
    updated_state = state_updates.join(history, "feature_type").withColumn(
        "clips", concat("earlier", "clips")
    )
    return state.rows.where(~col("open")).unionByName(updated_state.drop("earlier"))


def _make_bin_clipper(deviations: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    if deviations < 1:
        raise ValueError("Clipping at less than one deviation could remove every value")

    def clip_bins(bins: pd.DataFrame) -> pd.DataFrame:
        feature_type = bins.feature_type.iloc[0]
        clips = []
        needs_rescan = False
        low, high = bins.least.min(), bins.greatest.max()
        while low < high and not needs_rescan:
            mean = np.average(bins.centre, weights=bins.weight)
            sum_of_squares = (
                bins.weight * (bins.variance + (bins.centre - mean) ** 2)
            ).sum(skipna=False)
            stddev = np.sqrt(sum_of_squares / (bins.weight.sum() - 1))
            lower_bound = mean - deviations * stddev
            upper_bound = mean + deviations * stddev
            if not (low < lower_bound or high > upper_bound):
                break
            clips.append({"mean": mean, "deviation": stddev})
            bins = bins[(bins.greatest >= lower_bound) & (bins.least <= upper_bound)]
            needs_rescan = (
                bins.least.min() < lower_bound or bins.greatest.max() > upper_bound
            )
            low = max(bins.least.min(), lower_bound)
            high = min(bins.greatest.max(), upper_bound)
        return pd.DataFrame(
            [
                {
                    "feature_type": feature_type,
                    "low": low,
                    "high": high,
                    "open": needs_rescan,
                    "clips": clips,
                }
            ]
        )

    return clip_bins


def seasonal_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers for their feature type, grid cell and month of year."""
    return seasonal_anomalies(read_signals(spark, data_dir))


def iterated_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers found by sigma clipping, including those masked by more extreme values."""
    return iterated_anomalies(read_signals(spark, data_dir))
