"""Pairwise level differences (*gaps*) between wells measured on the same date, binned by distance.

The number of pairs is quadratic in well density, so pairs are aggregated within tasks. Each spatial cube takes its
local wells plus a halo of in-range wells from cubes with higher keys, and hashes them into parts of bounded size. A
pair of parts forms a *tile*. Tiles are distributed across Spark tasks, each of which returns one histogram.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidewell.functions.ellipsoid import AXES, surface_point
from tidewell.operators import cubes
from tidewell.operators.joins import (
    BLOCK_SETTING,
    DEFAULT_BLOCK_ROWS,
    balanced_join,
    sized,
)
from tidewell.operators.projection import fence
from tidewell.schema import DOUBLE, LONG, columns

FINEST_PAIR_METRES = 100
# Gaps share a histogram bin if their exponent and this many leading mantissa bits match.
GAP_BITS = 10
# Tasks with at most this many pairs return exact gaps, since a histogram would save no space.
SMALL_PAIR_COUNT = 2**15

_BLOCKS_PER_PART = 4
_ROWS_PER_TASK = 500_000
_TILE_KEY = ["timestamp", "cube", "first", "second"]
_PAIR_COUNTS_SCHEMA = columns(lag=LONG, gap=DOUBLE, pairs=LONG, mean_m=DOUBLE)

# Compare groups of nearby wells in chunks small enough for the arrays to fit in the CPU cache.
_WELLS_PER_GROUP = 256
_PAIRS_PER_STEP = 2**16


def compute_gap_percentiles_by_lag(
    wells: DataFrame, max_distance_m: float, percentile: int
) -> DataFrame:
    """Compute the number of ``pairs``, mean ``distance_m`` and given ``percentile`` of the level ``gap`` per ``lag``.

    Each pair of wells on the same date and less than ``max_distance_m`` apart is counted once. There are two lags per
    doubling of distance, starting at ``FINEST_PAIR_METRES``. Distances use single precision, and ``gap`` is accurate to
    0.05%.
    """
    partial_counts = _replicate_to_tiles(wells, max_distance_m).mapInArrow(
        _make_pair_counter(max_distance_m), _PAIR_COUNTS_SCHEMA
    )
    pair_count = F.sum("pairs")
    bins = partial_counts.groupBy("lag", "gap").agg(
        pair_count.alias("pairs"), expr("sum(pairs * mean_m) AS total_m")
    )
    window = Window.partitionBy("lag")
    return (
        bins.withColumn(
            "covers",
            100 * pair_count.over(window.orderBy("gap"))
            >= percentile * pair_count.over(window),
        )
        .groupBy("lag")
        .agg(
            (F.sum("total_m") / pair_count).alias("distance_m"),
            pair_count.alias("pairs"),
            F.min(when(col("covers"), col("gap"))).alias("gap"),
        )
    )


def _replicate_to_tiles(wells: DataFrame, max_distance_m: float) -> DataFrame:
    """Replicate each well to every tile with its ``part`` as ``first`` or ``second``, then partition and sort by tile."""
    conf = wells.sparkSession.conf
    cube_level = cubes.level_for_edge_length(2 * max_distance_m)
    join_keys = ["timestamp", "cube"]
    rows_per_part = _BLOCKS_PER_PART * int(
        conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    points = fence(wells.select("timestamp", surface_point().alias("point"), "level"))
    indexed = points.withColumn("home", cubes.cube_key("point", cube_level))
    replicated = cubes.with_nearby_cubes(
        indexed, "point", lit(max_distance_m), lit(cube_level)
    ).filter("cube <= home")

    is_local = col("cube") == col("home")
    local_parts = col("own_parts")
    halo_parts = col("guest_parts")
    counts = replicated.groupBy(*join_keys).agg(
        count_if(is_local).alias("own"), count_if(~is_local).alias("guest")
    )
    part_counts = {
        f"{side}_parts": ceil(col(side) / rows_per_part) for side in ("own", "guest")
    }
    tile_rows = F.sum(
        col("own") * (local_parts + halo_parts) + col("guest") * local_parts
    )
    cube_counts = sized(
        counts.filter("own > 0 AND own + guest > 1").withColumns(part_counts),
        tile_rows=tile_rows,
    )

    # Halo wells get the higher part numbers. They are paired with local wells here, and with each other in other cubes.
    point_hash = xxhash64("point")
    part = when(is_local, pmod(point_hash, local_parts)).otherwise(
        local_parts + pmod(point_hash, halo_parts)
    )
    partner_parts = sequence(
        lit(0), local_parts + when(is_local, halo_parts).otherwise(0) - 1
    )
    min_partitions = math.ceil((cube_counts.stats["tile_rows"] or 0) / _ROWS_PER_TASK)
    return (
        balanced_join(replicated, cube_counts, join_keys, row_id=["point"])
        .select(
            *join_keys,
            "point.*",
            "level",
            part.alias("part"),
            explode(partner_parts).alias("partner"),
        )
        .withColumns(
            {"first": least("part", "partner"), "second": greatest("part", "partner")}
        )
        .drop("partner")
        .repartition(
            max(min_partitions, int(conf.get("spark.sql.shuffle.partitions"))),
            *_TILE_KEY,
        )
        .sortWithinPartitions(*_TILE_KEY)
    )


def _make_pair_counter(
    max_distance_m: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that counts pairs in a histogram indexed by the bits of two float32 values.

    The lag is the exponent of the squared distance. The bin is the gap's exponent and first ``GAP_BITS`` mantissa bits.
    """
    max_dist_sq = float(max_distance_m) ** 2
    finest_dist_sq = float(FINEST_PAIR_METRES) ** 2
    fraction_bits, exponent_bias = 23, 127
    bin_bits = 8 + GAP_BITS
    dropped_bits = fraction_bits - GAP_BITS
    # Excluded pairs go to a sentinel lag after the last valid one.
    first_lag = math.frexp(finest_dist_sq)[1] - 1
    sentinel_lag = math.frexp(max(max_dist_sq, finest_dist_sq))[1]
    sentinel = np.float32(2.0**sentinel_lag)

    def iter_tile_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], np.ndarray]]:
        for batch in batches:
            keys = np.column_stack(
                [batch[name].to_numpy().astype(np.int64) for name in _TILE_KEY]
            )
            rows = np.stack(
                [batch[name].to_numpy() for name in (*AXES, "level", "part")]
            )
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from zip(keys[[0, *starts]].tolist(), np.split(rows, starts, axis=1))

    def iter_group_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for (*_, first, second), chunks in groupby(
            iter_tile_chunks(batches), lambda chunk: chunk[0]
        ):
            tile = np.hstack([rows for _, rows in chunks])
            wells, candidates = (
                tile[:4].compress(tile[4] == part, axis=1) for part in (first, second)
            )
            if wells.size:
                yield from split_into_groups(
                    wells, None if first == second else candidates
                )

    def split_into_groups(
        wells: np.ndarray, candidates: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Recursively bisect ``wells`` into groups, each with its in-range ``candidates``. None means a self-join."""
        low = wells[:3].min(axis=1, keepdims=True)
        high = wells[:3].max(axis=1, keepdims=True)
        if candidates is not None:
            candidates = candidates.compress(
                np.square(candidates[:3] - candidates[:3].clip(low, high)).sum(axis=0)
                < max_dist_sq,
                axis=1,
            )
            if not candidates.size:
                return
        if wells.shape[1] <= _WELLS_PER_GROUP:
            yield wells, wells if candidates is None else candidates
            return
        half = wells.shape[1] // 2
        order = np.argpartition(wells[np.argmax(high - low)], half)
        lower = wells.take(order[:half], axis=1)
        upper = wells.take(order[half:], axis=1)
        yield from split_into_groups(lower, candidates)
        yield from split_into_groups(upper, candidates)
        if candidates is None:
            yield from split_into_groups(lower, upper)

    def iter_pair_metrics(
        group: np.ndarray, candidates: np.ndarray, buffers: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield zero-based lags, signed gaps and distances for each chunk of pairs, reusing ``buffers``."""
        is_self_join = candidates is group
        centre = group[:3].mean(axis=1, keepdims=True)
        if not is_self_join:
            # Sort by distance from the group's centre so that each chunk spans few lags.
            candidates = candidates.take(
                np.argsort(np.square(candidates[:3] - centre).sum(axis=0)), axis=1
            )
        a, b = group[:3] - centre, candidates[:3] - centre
        left = np.vstack([-2 * a, np.square(a).sum(axis=0), np.ones(a.shape[1])]).T
        right = np.vstack([b, np.ones(b.shape[1]), np.square(b).sum(axis=0)])
        chunk_size = _PAIRS_PER_STEP // len(left)
        for start in range(0, candidates.shape[1], chunk_size):
            chunk = candidates[:, start : start + chunk_size]
            shape = len(left), chunk.shape[1]
            scratch, distances, dist_sq = (
                buffer[: math.prod(shape)].reshape(shape) for buffer in buffers
            )
            dist_sq[:] = np.matmul(
                left, right[:, start : start + chunk_size], out=scratch
            )
            np.sqrt(dist_sq, out=distances)
            is_valid = dist_sq < max_dist_sq
            if dist_sq.min() < finest_dist_sq:
                # The matrix product is too imprecise to distinguish near-zero distances from zero, so recompute them.
                near_zero = np.divmod(np.flatnonzero(dist_sq < 1), shape[1])
                distances[near_zero] = np.linalg.norm(
                    group[:3, near_zero[0]] - chunk[:3, near_zero[1]], axis=0
                )
                is_valid &= distances > 0
                np.maximum(dist_sq, finest_dist_sq, out=dist_sq)
            if is_self_join:
                is_valid &= np.tri(*shape, -start - 1, dtype=bool)
            if not is_valid.all():
                np.maximum(dist_sq, ~is_valid * sentinel, out=dist_sq)
                dist_sq.clip(0, sentinel, out=dist_sq)
            lags = dist_sq.view(np.int32)
            lags >>= fraction_bits
            lags -= exponent_bias + first_lag
            yield lags.ravel(), np.subtract(
                group[3, :, None], chunk[3], out=scratch
            ).ravel(), distances.ravel()

    def update_histogram(
        lags: np.ndarray,
        gaps: np.ndarray,
        distances: np.ndarray,
        histogram: np.ndarray,
        distance_sums: np.ndarray,
    ) -> None:
        for lag in range(lags.min(), min(lags.max() + 1, len(distance_sums))):
            distance_sums[lag] += distances @ (lags == lag).astype(np.float32)
        gaps_f32 = gaps.astype(np.float32)
        bin_indices = np.abs(gaps_f32, out=gaps_f32).view(np.int32)
        bin_indices >>= dropped_bits
        bin_indices |= np.left_shift(lags, bin_bits, out=lags)
        np.add.at(histogram.ravel(), bin_indices, 1)

    def get_nonempty_bins(
        histogram: np.ndarray, distance_sums: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lags, bins = np.divmod(np.flatnonzero(histogram[:-1] > 0), 2**bin_bits)
        lower_edge_bits = (bins << dropped_bits).astype(np.int32)
        # Represent each bin by its midpoint, but preserve zero and infinite gaps.
        use_midpoint = (lower_edge_bits > 0) & np.isfinite(
            lower_edge_bits.view(np.float32)
        )
        gaps = (
            np.where(
                use_midpoint, lower_edge_bits + 2 ** (dropped_bits - 1), lower_edge_bits
            )
            .view(np.float32)
            .astype(float)
        )
        return (
            lags,
            gaps,
            distance_sums[lags] / histogram.sum(axis=1)[lags],
            histogram[lags, bins],
        )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance_sums = np.zeros(sentinel_lag - first_lag)
        exact_pairs = []
        exact_count = 0
        histogram = np.zeros((len(distance_sums) + 1, 2**bin_bits), np.int64)
        buffers = [
            np.empty(_PAIRS_PER_STEP),
            *np.empty((2, _PAIRS_PER_STEP), np.float32),
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            for group, candidates in iter_group_pairs(batches):
                for lags, gaps, distances in iter_pair_metrics(
                    group, candidates, buffers
                ):
                    if exact_count <= SMALL_PAIR_COUNT:
                        valid = np.flatnonzero(lags < len(distance_sums))
                        exact_pairs.append(
                            (
                                lags[valid].astype(np.int64),
                                abs(gaps[valid]),
                                distances[valid],
                                np.ones_like(valid),
                            )
                        )
                        exact_count += len(valid)
                    update_histogram(lags, gaps, distances, histogram, distance_sums)
        if exact_count:
            result = (
                get_nonempty_bins(histogram, distance_sums)
                if exact_count > SMALL_PAIR_COUNT
                else map(np.concatenate, zip(*exact_pairs))
            )
            lags, gaps, means, counts = result
            yield pa.record_batch(
                [first_lag + lags, gaps, counts, means.astype(float)],
                _PAIR_COUNTS_SCHEMA.names,
            )

    return count_pairs
