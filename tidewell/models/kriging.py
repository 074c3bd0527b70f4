"""Depth-to-water maps with uncertainty estimates, using ordinary kriging (N. Cressie, Statistics for Spatial Data).

Outlier readings are first replaced based on each well's own history. The variogram is fitted to all pairs of individual
wells within range, down to separations of tens of metres. For the maps, each date's wells are averaged per *block*, a
spatial cube, so the work per grid node is bounded by geometry regardless of the number of wells. A block's weight
depends on its well count, spatial extent and within-block variance.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    flatten,
    lit,
    percentile_approx,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from tidewell.functions.ellipsoid import AXES, to_lat_lon, surface_point
from tidewell.models.well_pairs import compute_gap_percentiles_by_lag
from tidewell.operators import cubes
from tidewell.operators.grid_nodes import NODE_COLUMNS, with_nodes_in_radius
from tidewell.operators.joins import balanced_join
from tidewell.operators.projection import readings, repartition_for_compute
from tidewell.schema import DOUBLE, GROUNDWATER_LEVEL, POSITION, columns
from tidewell.session import materialize_with_metrics
from tidewell.sources.inputs import read_signals

# A level is an outlier if it lies outside its well's quartiles by more than this many interquartile ranges plus half
# the absolute median. Outliers are replaced with the median if the well has at least MIN_HISTORY readings.
OUTLIER_FENCE_FACTOR = 3.0
MIN_HISTORY = 4

# Weight of the nugget prior relative to a block's observed variance, expressed as a number of wells.
_PRIOR_WELLS = 4


@dataclass(frozen=True)
class Variogram:
    """Exponential model of the semivariance at a lag of h metres: ``nugget + sill * (1 - exp(-h / range_m))``."""

    nugget: float
    sill: float
    range_m: float


def kriged_level_surface(
    signals: DataFrame,
    nodes_per_degree: int = 8,
    metres: float = 30_000,
    block_metres: float = 4000,
) -> DataFrame:
    """Return the water level ``estimate`` for each timestamp and grid node within ``metres`` of a block.

    ``stddev`` is the kriging standard error. One variogram is fitted across all dates and included in every row.
    """
    blocks, variogram = learn(signals, metres, block_metres)
    variogram_cols = {name: lit(value) for name, value in asdict(variogram).items()}
    node_blocks = with_nodes_in_radius(
        repartition_for_compute(blocks, "block"), nodes_per_degree, metres
    )
    return krige(node_blocks, ["timestamp", *NODE_COLUMNS], variogram).withColumns(
        variogram_cols
    )


def learn(
    signals: DataFrame, metres: float, block_metres: float
) -> tuple[DataFrame, Variogram]:
    """Return the block aggregates for all dates and a variogram fitted for a search radius of ``metres``."""
    wells, metrics = materialize_with_metrics(
        aggregate_well_levels(signals), variance=var_pop("level")
    )
    variogram = fit_variogram(
        empirical_variogram(wells, 2 * metres), metrics["variance"] or 0.0
    )
    return aggregate_level_blocks(wells, block_metres), variogram


def aggregate_well_levels(signals: DataFrame) -> DataFrame:
    """Compute the mean ``level`` and reading ``count`` per well and timestamp, replacing outliers with the median."""
    wells = readings(signals, GROUNDWATER_LEVEL)
    value = col("normalized_value")
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], 200).alias("quartiles")
    well_stats = wells.groupBy(*POSITION).agg(quartiles, count("*").alias("history"))
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    margin = OUTLIER_FENCE_FACTOR * (q3 - q1) + F.abs(median) / 2
    is_outlier = (col("history") >= MIN_HISTORY) & ~value.between(
        q1 - margin, q3 + margin
    )
    return (
        balanced_join(
            wells, well_stats, POSITION, row_id=["signal_id"], row_counts="history"
        )
        .groupBy("timestamp", *POSITION)
        .agg(
            avg(when(is_outlier, median).otherwise(value)).alias("level"),
            count("*").alias("count"),
        )
    )


def aggregate_level_blocks(wells: DataFrame, block_metres: float) -> DataFrame:
    """Compute the number of ``wells`` and the mean and variance of position and ``level`` per block and timestamp."""
    points = wells.withColumn("point", surface_point())
    blocks = points.groupBy(
        "timestamp",
        cubes.cube_key("point", cubes.level_for_edge_length(block_metres)).alias(
            "block"
        ),
    ).agg(
        avg("level").alias("level"),
        count("*").alias("wells"),
        F.sum("count").alias("count"),
        var_pop("level").alias("scatter"),
        sum(var_pop(f"point.{axis}") for axis in AXES).alias("extent"),
        struct(*(avg(f"point.{axis}").alias(axis) for axis in AXES)).alias("middle"),
    )
    return blocks.withColumns(dict(zip(POSITION, to_lat_lon("middle")))).drop("middle")


def empirical_variogram(wells: DataFrame, metres: float) -> DataFrame:
    """Compute the number of well ``pairs`` and their semivariance per lag bin, up to ``metres``.

    There are two bins per doubling of distance, and each pair of wells on the same date is counted once. Dense areas
    are split across tasks and their pairs are never materialized, but the cost is still quadratic. The variance comes
    from a normal distribution matched to the 95th percentile of the absolute differences, so that a few outlier wells
    do not inflate every error estimate.
    """
    return (
        compute_gap_percentiles_by_lag(wells, metres, 95)
        .withColumn("semivariance", (col("gap") / 1.96) ** 2 / 2)
        .drop("gap")
    )


def fit_variogram(lags: DataFrame, variance: float) -> Variogram:
    """Fit an exponential model to an empirical variogram. With too few bins, assign all ``variance`` to the nugget."""
    bins = np.array(
        lags.select("distance_m", "pairs", "semivariance").collect(), dtype=float
    ).reshape(-1, 3)
    distances, pair_counts, semivariances = bins[
        np.isfinite(bins).all(axis=1) & (bins[:, 2] > 0)
    ].T
    if len(distances) < 3:
        return Variogram(variance, 0.0, 1.0)
    fits = []
    for range_m in np.geomspace(distances.min(), distances.max() * 3, 80):
        basis = 1 - np.exp(-distances / range_m)
        fitted = np.average(semivariances, weights=pair_counts)
        # Reweight iteratively, since a bin's uncertainty scales with its fitted semivariance (Cressie, 1985).
        for _ in range(4):
            weights = pair_counts / np.maximum(fitted, semivariances.min()) ** 2
            sill = max(np.polyfit(basis, semivariances, 1, w=np.sqrt(weights))[0], 0.0)
            nugget = max(np.average(semivariances - sill * basis, weights=weights), 0.0)
            fitted = nugget + sill * basis
        fits.append(
            (
                pair_counts @ (semivariances / fitted + np.log(fitted)),
                float(nugget),
                float(sill),
                float(range_m),
            )
        )
    return Variogram(*min(fits)[1:])


def krige(
    node_blocks: DataFrame, key_cols: Sequence[str], variogram: Variogram
) -> DataFrame:
    """Estimate the level per ``key_cols`` group from rows that pair a target ``node`` with a block at ``point``."""
    offsets = (col(f"point.{axis}") - col(f"node.{axis}") for axis in AXES)
    nodes = node_blocks.groupBy(*key_cols).agg(
        F.sum("count").alias("signal_count"),
        count("*").alias("block_count"),
        flatten(
            collect_list(array(*offsets, "level", "wells", "scatter", "extent"))
        ).alias("blocks"),
    )
    schema = StructType(
        [*nodes.drop("blocks").schema, *columns(estimate=DOUBLE, stddev=DOUBLE)]
    )
    return nodes.mapInArrow(_make_kriging_solver(**asdict(variogram)), schema)


def _make_kriging_solver(
    nugget: float, sill: float, range_m: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` kriging function. Nodes with the same number of blocks are solved together."""
    # The equations are normalized by the total variance. A tiny nugget keeps them non-singular when blocks coincide.
    total_variance = sill + nugget
    sill_ratio = min(sill / total_variance, 1 - 1e-6) if 0 < sill < np.inf else 0.0

    def solve(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, size = blocks[..., :3], blocks.shape[1]
        levels, well_counts, level_var, position_var = np.moveaxis(
            blocks[..., 3:], -1, 0
        )
        # Compute the root-mean-square distance between the wells of each pair of blocks.
        distances = position_var[:, :, None] + position_var[:, None]
        offsets = np.empty_like(distances)
        for coords in np.moveaxis(positions, -1, 0).copy():
            distances += np.square(
                np.subtract(coords[:, :, None], coords[:, None], out=offsets),
                out=offsets,
            )
        np.divide(np.sqrt(distances, out=distances), -range_m, out=distances)
        lhs = np.ones((len(blocks), size + 1, size + 1))
        rhs = np.ones((len(blocks), size + 1))
        np.multiply(
            sill_ratio, np.exp(distances, out=distances), out=lhs[:, :size, :size]
        )
        lhs[:, size, size] = 0
        diag = np.arange(size)
        sum_squares = (
            np.nan_to_num(well_counts * level_var / total_variance, posinf=0)
            if total_variance
            else 0
        )
        lhs[:, diag, diag] += (
            (_PRIOR_WELLS * (1 - lhs[:, diag, diag]) + sum_squares)
            / (_PRIOR_WELLS + well_counts - 1)
            / well_counts
        )
        rhs[:, :size] = sill_ratio * np.exp(
            -np.sqrt(np.square(positions).sum(axis=-1) + position_var) / range_m
        )
        weights = np.linalg.solve(lhs, rhs[..., None])[..., 0]
        variance = total_variance * (1 - (weights * rhs).sum(axis=1))
        return (weights[:, :size] * levels).sum(axis=1), np.sqrt(
            np.maximum(variance, 0)
        )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["blocks"].flatten().to_numpy().reshape(-1, 7)
            sizes = batch["block_count"].to_numpy()
            starts = np.cumsum(sizes) - sizes
            estimate, stddev = np.empty((2, batch.num_rows))
            for size in np.unique(sizes):
                indices = np.flatnonzero(sizes == size)
                for nodes in np.array_split(
                    indices, min(len(indices), len(indices) * size**2 // 2**15 + 1)
                ):
                    estimate[nodes], stddev[nodes] = solve(
                        blocks[starts[nodes, None] + np.arange(size)]
                    )
            result = batch.drop_columns("blocks").append_column(
                "estimate", pa.array(estimate)
            )
            yield result.append_column("stddev", pa.array(stddev))

    return solve_partition


def kriged_level_surface_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a depth-to-water map with uncertainty estimates for each measurement date."""
    return kriged_level_surface(read_signals(spark, data_dir))
