"""Compute the exact median value of each site's neighbours.

Sparse areas use a join with nearby sites and Spark's ``median``. Dense areas have too many pairs to enumerate, so
sites are partitioned into *tiles* by position and candidates into *blocks* by value, both of bounded size, and each
task processes one tile and one block. The first pass counts each site's neighbours per block. The second searches
only the block containing the site's median and extracts it.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    median,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tidewell.functions.ellipsoid import (
    AXES,
    MAX_CURVATURE_RADIUS,
    MIN_CURVATURE_RADIUS,
    is_within,
    surface_point,
)
from tidewell.operators import cubes
from tidewell.operators.joins import balanced_join, sized
from tidewell.operators.ordered import partition_into_chunks, with_running_total
from tidewell.operators.projection import repartition_for_compute
from tidewell.schema import DOUBLE, LONG, POSITION, columns
from tidewell.session import materialize

SPARSE_CANDIDATES = 1024
BLOCK_ROWS = 200_000

# Up to this distance, a single chord-length threshold identifies neighbours to within 2 mm in all directions.
MAX_METRES = 50_000

_OTHER_POSITION = ["other_latitude", "other_longitude"]
_TASK_KEY = ["cube", "tile", "block"]
_TILES_PER_CUBE = 32
_SITES_PER_BATCH = 64


def with_neighbour_median(
    sites: DataFrame,
    value_col: str,
    metres: float,
    sparse_candidates: int = SPARSE_CANDIDATES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``neighbour_count`` and ``neighbour_median`` for distinct, valid positions with a value in ``value_col``.

    The neighbours of a site are the other sites within ``metres``.
    """
    if metres > MAX_METRES:
        raise ValueError(
            f"Neighbours lie at most {MAX_METRES:,} m away, not {metres:,} m"
        )
    level = cubes.level_for_edge_length(2 * metres)
    points = sites.select(
        *POSITION, col(value_col).alias("value"), surface_point().alias("point")
    )
    points = materialize(points.withColumn("cube", cubes.cube_key("point", level)))
    other_points = points.drop("cube").toDF(*_OTHER_POSITION, "other_value", "other")
    candidates = cubes.with_nearby_cubes(
        other_points, "other", lit(float(metres)), lit(level)
    )
    dense_cubes = sized(
        candidates.groupBy("cube")
        .count()
        .where(col("count") > sparse_candidates)
        .select("cube")
    )

    def join_dense_cubes(how: str) -> tuple[DataFrame, DataFrame]:
        return (
            balanced_join(points, dense_cubes, ["cube"], how, row_id=POSITION),
            balanced_join(
                candidates, dense_cubes, ["cube"], how, row_id=_OTHER_POSITION
            ),
        )

    if dense_cubes.count:
        dense_medians = _compute_dense_medians(
            *join_dense_cubes("left_semi"), metres, block_rows
        )
        medians = _compute_sparse_medians(
            *join_dense_cubes("left_anti"), metres
        ).unionByName(dense_medians)
    else:
        medians = _compute_sparse_medians(points, candidates, metres)
    return medians.withColumnRenamed("value", value_col)


def _compute_sparse_medians(
    points: DataFrame, candidates: DataFrame, metres: float
) -> DataFrame:
    """Compute medians with a join. Self-matches retain isolated sites; grouping by the join key avoids a shuffle."""
    neighbour_value = when(
        struct(*POSITION) != struct(*_OTHER_POSITION), col("other_value")
    )
    return (
        points.join(candidates.hint("merge"), "cube")
        .where(is_within("point", "other", metres))
        .groupBy("cube", *POSITION, "value")
        .agg(
            count(neighbour_value).alias("neighbour_count"),
            median(neighbour_value).alias("neighbour_median"),
        )
        .drop("cube")
    )


def _compute_dense_medians(
    points: DataFrame, candidates: DataFrame, metres: float, block_rows: int
) -> DataFrame:
    ranked_candidates = _rank_within_cube(candidates, ["other_value", *_OTHER_POSITION])
    block = floor(col("rank") / block_rows).alias("block")
    block_candidates = materialize(
        ranked_candidates.select(
            "cube", block, "rank", *_OTHER_POSITION, "other_value", "other.*"
        )
    )

    spatial_key = cubes.cube_key("point", cubes.FINEST_LEVEL)
    ranked_sites = _rank_within_cube(
        points.withColumn("place", spatial_key), ["place", *POSITION]
    )
    tile_rows = least(
        greatest(col("size") / _TILES_PER_CUBE, lit(SPARSE_CANDIDATES)), lit(block_rows)
    )
    tiled_sites = ranked_sites.select(
        "cube",
        *POSITION,
        "value",
        "point.*",
        floor(col("rank") / tile_rows).alias("tile"),
    )
    blocks = block_candidates.select("cube", "block").distinct()
    queries = balanced_join(
        tiled_sites, blocks, ["cube"], row_id=POSITION, table_id=["block"]
    )

    site_window = Window.partitionBy(*POSITION)
    count_in_block = col("found")
    total_count = col("neighbour_count")
    # The first pass requests no ranks. Its counts determine the median's block and its ranks within that block.
    counts_df = _search_blocks(
        queries.withColumns({"low_rank": lit(-1), "high_rank": lit(-1)}),
        block_candidates,
        metres,
    )
    rank_offset = (
        F.sum(count_in_block).over(site_window.orderBy("block")) - count_in_block
    )
    median_blocks = (
        counts_df.withColumn("neighbour_count", F.sum(count_in_block).over(site_window))
        .withColumns(
            {
                "low_rank": floor((total_count - 1) / 2) - rank_offset,
                "high_rank": floor(total_count / 2) - rank_offset,
            }
        )
        .where("high_rank >= 0 AND low_rank < found")
        .drop("found", "low", "high")
    )
    values_by_site = _search_blocks(median_blocks, block_candidates, metres).groupBy(
        *POSITION, "value", "neighbour_count"
    )
    return values_by_site.agg(
        ((F.max("low") + F.max("high")) / 2).alias("neighbour_median")
    )


def _rank_within_cube(df: DataFrame, order_cols: list[str]) -> DataFrame:
    return with_running_total(
        partition_into_chunks(df, ["cube"], order_cols),
        ["cube"],
        order_cols,
        lit(1),
        "rank",
        "size",
    )


def _search_blocks(
    queries: DataFrame, candidates: DataFrame, metres: float
) -> DataFrame:
    """Add each site's neighbour count in the block as ``found``, and the values at ``low_rank`` and ``high_rank``."""
    queries = materialize(queries)
    tile_candidates = candidates.join(
        queries.select(*_TASK_KEY).distinct(), ["cube", "block"]
    )
    # Re-aliasing the columns assigns new expression IDs, which Spark needs to disambiguate the two sides.
    tile_candidates = tile_candidates.toDF(*tile_candidates.columns)
    schema = StructType(
        [*queries.schema, *columns(found=LONG, low=DOUBLE, high=DOUBLE)]
    )
    query_groups, candidate_groups = (
        repartition_for_compute(df, *_TASK_KEY).groupBy(*_TASK_KEY)
        for df in (queries, tile_candidates)
    )
    return query_groups.cogroup(candidate_groups).applyInPandas(
        _make_block_searcher(metres), schema
    )


def _make_block_searcher(
    metres: float,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build the cogroup UDF. It batches nearby sites so that most candidates are accepted or rejected per batch."""
    diameter = MIN_CURVATURE_RADIUS + MAX_CURVATURE_RADIUS
    max_chord = diameter * math.sin(metres / diameter)
    axes = list(AXES)

    def split_into_batches(points: np.ndarray, indexes: np.ndarray) -> list[np.ndarray]:
        if len(indexes) <= _SITES_PER_BATCH:
            return [indexes]
        sorted_indexes = indexes[
            np.argsort(points[indexes, np.ptp(points[indexes], axis=0).argmax()])
        ]
        return [
            batch
            for half in np.array_split(sorted_indexes, 2)
            for batch in split_into_batches(points, half)
        ]

    def make_neighbour_counter(
        points: np.ndarray, self_indexes: np.ndarray, other_points: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """For a batch of sites, build a function that counts each site's neighbours among the first ``n`` candidates.

        ``self_indexes`` holds each site's own candidate index, or infinity if it is not a candidate. Only candidates
        near the search boundary are tested per site.
        """
        centre = points.mean(axis=0)
        points = points - centre
        other_points = other_points - centre[:, None]
        radius = np.linalg.norm(points, axis=1).max()
        distances = np.sqrt(np.einsum("ij,ij->j", other_points, other_points))
        interior = np.flatnonzero(distances < max_chord - radius)
        boundary = np.flatnonzero(abs(distances - max_chord) <= radius)
        # This is |point - other|^2 <= max_chord^2, expanded so that it needs only one matrix multiplication.
        is_neighbour = (
            2 * points @ other_points[:, boundary] - distances[boundary] ** 2
            >= (points**2).sum(axis=1)[:, None] - max_chord**2
        )
        boundary_counts = np.pad(is_neighbour, ((0, 0), (1, 0))).cumsum(
            axis=1, dtype=np.int32
        )
        site_indexes = np.arange(len(points))
        return (
            lambda n: interior.searchsorted(n)
            + boundary_counts[site_indexes, boundary.searchsorted(n)]
            - (self_indexes < n)
        )

    def search_block(sites: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("rank", ignore_index=True).reset_index()
        self_indexes = (
            sites.merge(
                candidates, how="left", left_on=POSITION, right_on=_OTHER_POSITION
            )["index"]
            .fillna(np.inf)
            .to_numpy()
        )
        points = sites[axes].to_numpy()
        other_points = np.ascontiguousarray(candidates[axes].to_numpy().T)
        ranks = sites[["low_rank", "high_rank"]].to_numpy().T
        neighbour_counts = np.zeros(len(sites), dtype=np.int64)
        value_indexes = np.zeros(ranks.shape, dtype=np.int64)
        for batch in split_into_batches(points, np.arange(len(sites))):
            count_neighbours = make_neighbour_counter(
                points[batch], self_indexes[batch], other_points
            )
            neighbour_counts[batch] = count_neighbours(len(candidates))
            # Binary search for the candidate at which each site's neighbour count exceeds the requested rank.
            for bit in reversed(range(len(candidates).bit_length())):
                value_indexes[:, batch] += (
                    count_neighbours(value_indexes[:, batch] + 2**bit)
                    <= ranks[:, batch]
                ) * 2**bit
        values = candidates["other_value"].to_numpy().take(value_indexes, mode="clip")
        low, high = np.where((ranks >= 0) & (ranks < neighbour_counts), values, np.nan)
        return sites.assign(found=neighbour_counts, low=low, high=high)

    return search_block
