"""Score each signal by its deviation from the value predicted by all other signals.

Several peer groups each provide a leave-one-out estimate: the signal's region, overall and in the same month of the
year; its local area, overall and on the same day; and its own site, overall, in the same month of the year and in the
same year. A regression per feature type learns how to weight these estimates, so wells rely on their own history and
buoys on readings close in time. The score is the absolute prediction error in robust standard deviations.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    month,
    pandas_udf,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from tidewell.functions.times import calendar_date
from tidewell.functions.values import finite_or_null, grid_index
from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.schema import POSITION
from tidewell.session import materialize, run_concurrently
from tidewell.sources.inputs import read_signals

REGION_DEGREES = 4.0
AREA_DEGREES = 0.25

_TYPE, _ID = ["feature_type"], ["signal_id"]
_OUTPUT_COLUMNS = [
    "signal_id",
    "feature_type",
    "timestamp",
    *POSITION,
    "normalized_value",
]

# The model is trained on values clipped to these quantiles, so that an outlier such as 999 does not skew its peers.
_CLIP_QUANTILES = [0.005, 0.5, 0.995]
# The smoothing weight, in readings, of the parent group's estimate in that of a narrower group.
_PRIOR_WEIGHT = 0.1
_MAD_SCALE_FACTOR = 1.4826


class _PeerGroup(NamedTuple):
    """A peer group, defined by its grouping ``key``, and the parent group (``wider``) used as its prior."""

    name: str
    wider: str
    key: list[str]


_REGION = ["region_north", "region_east"]
_AREA = ["area_north", "area_east"]

# Signals are aggregated only twice. Each list's groups are rolled up from the cells defined by all its keys combined.
_BY_AREA_AND_DAY = [
    _PeerGroup("region", "everywhere", _REGION),
    _PeerGroup("season", "region", [*_REGION, "month"]),
    _PeerGroup("area", "region", [*_REGION, *_AREA]),
    _PeerGroup("neighbours", "area", [*_REGION, *_AREA, "day"]),
]
_BY_SITE_AND_MONTH = [
    _PeerGroup("history", "area", POSITION),
    _PeerGroup("own_season", "history", [*POSITION, "month"]),
    _PeerGroup("own_year", "history", [*POSITION, "year"]),
]


def learned_anomaly_scores(signals: DataFrame) -> DataFrame:
    """Return each signal with its ``expected_value`` and ``anomaly_score``. Signals with no finite value score null."""
    features = [
        lit(1.0),
        *(col(group.name) for group in _BY_AREA_AND_DAY + _BY_SITE_AND_MONTH),
    ]
    estimates_df = _with_peer_estimates(signals.select(*_OUTPUT_COLUMNS))
    features_df = materialize(
        estimates_df.select(
            *_OUTPUT_COLUMNS,
            "typical",
            "value",
            "has_history",
            "has_neighbours",
            *features[1:],
        )
    )
    weighted_df = balanced_join(
        features_df,
        _fit_ridge_weights(features_df, features),
        _TYPE,
        "left",
        row_id=_ID,
    )
    prediction = col("typical") + sum(
        col("weights")[i] * feature for i, feature in enumerate(features)
    )
    errors_df = weighted_df.withColumn("expected_value", prediction).withColumn(
        "error", F.abs(finite_or_null("normalized_value") - col("expected_value"))
    )

    # Predictions are more accurate for signals with history and neighbours, so each segment gets its own error scale.
    segment_keys = [*_TYPE, "has_history", "has_neighbours"]
    robust_std = percentile_approx("error", 0.5, 1000) * _MAD_SCALE_FACTOR
    scales = errors_df.groupBy(*segment_keys).agg(
        greatest(robust_std, avg("error") / 10, lit(1e-9)).alias("scale")
    )
    scored_df = balanced_join(errors_df, scales, segment_keys, row_id=_ID)
    return scored_df.select(
        *_OUTPUT_COLUMNS,
        "expected_value",
        (col("error") / col("scale")).alias("anomaly_score"),
    )


def _with_peer_estimates(signals: DataFrame) -> DataFrame:
    """Add the clipped ``value`` and each peer group's estimate, centred on the feature type's median (``typical``)."""
    finite_value = finite_or_null("normalized_value")
    quantiles = percentile_approx(finite_value, _CLIP_QUANTILES, 2000).alias("limits")
    limits = signals.groupBy(*_TYPE).agg(quantiles, count("*").alias("rows"))
    low, median, high = (col("limits")[i] for i in range(3))
    df = clipped_df = balanced_join(
        signals, limits, _TYPE, row_id=_ID, row_counts="rows"
    ).select(
        *_OUTPUT_COLUMNS,
        median.alias("typical"),
        (
            when(finite_value < low, low)
            .when(finite_value > high, high)
            .otherwise(finite_value)
            - median
        ).alias("value"),
        lit(0.0).alias("everywhere"),
    )

    def aggregate_groups(groups: list[_PeerGroup]) -> SizedTable:
        """Compute each group's sum and count for every cell. The calendar and grid bound the window partition sizes."""
        aggregates = (
            F.sum("value").alias("sum"),
            count("value").alias("count"),
            count("*").alias("rows"),
        )
        cells = clipped_df.groupBy(*_grouping_columns(groups)).agg(*aggregates)
        window_sums = (
            F.sum(metric)
            .over(Window.partitionBy(*_TYPE, *group.key))
            .alias(f"{group.name}_{metric}")
            for group in groups
            for metric in ("sum", "count")
        )
        return sized(
            cells.select(
                xxhash64(*cells.columns[:-3]).alias("cell"), "rows", *window_sums
            )
        )

    group_sets = [_BY_AREA_AND_DAY, _BY_SITE_AND_MONTH]
    for groups, group_totals in zip(
        group_sets, run_concurrently(signals.sparkSession, aggregate_groups, group_sets)
    ):
        df = df.withColumn("cell", xxhash64(*_grouping_columns(groups)))
        df = balanced_join(
            df, group_totals, ["cell"], "left", row_id=_ID, row_counts="rows"
        ).drop("rows")
        for group in groups:
            peer_count = col(f"{group.name}_count") - isnotnull("value").cast("long")
            peer_sum = coalesce(f"{group.name}_sum", lit(0.0)) - coalesce(
                "value", lit(0.0)
            )
            estimate = (peer_sum + _PRIOR_WEIGHT * col(group.wider)) / (
                peer_count + _PRIOR_WEIGHT
            )
            df = df.withColumns(
                {group.name: estimate, f"has_{group.name}": peer_count > 0}
            )
    return df


def _grouping_columns(groups: list[_PeerGroup]) -> list[Column]:
    derived = {
        **{
            name: grid_index(coordinate, REGION_DEGREES)
            for name, coordinate in zip(_REGION, POSITION)
        },
        **{
            name: grid_index(coordinate, AREA_DEGREES)
            for name, coordinate in zip(_AREA, POSITION)
        },
        "day": calendar_date(),
        "month": month("timestamp"),
        "year": year("timestamp"),
    }
    names = dict.fromkeys([*_TYPE, *(name for group in groups for name in group.key)])
    return [derived.get(name, col(name)).alias(name) for name in names]


def _fit_ridge_weights(df: DataFrame, features: list[Column]) -> DataFrame:
    """Fit a ridge regression of ``value`` on the features for each feature type, using the normal equations."""
    n_features = len(features)

    @pandas_udf("array<double>")
    def solve_normal_equations(products: pd.Series) -> pd.Series:
        equations = np.stack(products).reshape(-1, n_features, n_features + 1)
        gram_matrices = equations[..., :n_features]
        targets = equations[..., n_features:]
        penalty = np.eye(n_features) * (1e-4 * gram_matrices + 1e-9)
        return pd.Series(
            list(np.linalg.solve(gram_matrices + penalty, targets)[..., 0])
        )

    products = [
        F.sum(left * right) for left in features for right in (*features, col("value"))
    ]
    sums = (
        df.where(isnotnull("value"))
        .groupBy(*_TYPE)
        .agg(array(*products).alias("products"))
    )
    return sums.select(*_TYPE, solve_normal_equations("products").alias("weights"))


def learned_anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score of every stored signal."""
    return learned_anomaly_scores(read_signals(spark, data_dir))
