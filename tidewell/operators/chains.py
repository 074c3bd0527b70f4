"""Single-linkage clustering of points without enumerating all neighbour pairs.

Cubes are small enough that all points within one are neighbours, so the problem reduces to whether two nearby cubes
contain any pair within range. Bounding spheres resolve most cases. Dense, unresolved cubes are subdivided, and only the
remaining small ones are compared point by point.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tidewell.functions.ellipsoid import (
    chord,
    chord_lower_bound,
    is_within,
    surface_point,
)
from tidewell.operators import cubes
from tidewell.operators.components import connected_components
from tidewell.operators.joins import balanced_join, sized
from tidewell.session import materialize

# An unresolved pair of cubes is compared point by point if it has at most this many point pairs.
MAX_DIRECT_PAIRS = 4096


def with_single_linkage_clusters(
    sites: DataFrame, max_distance_m: float, site_id: Sequence[str]
) -> DataFrame:
    """Add a ``group`` id that sites share if and only if they are connected by hops of at most ``max_distance_m``."""
    level = cubes.level_for_edge_length(0.999 * max_distance_m / math.sqrt(3)) + 1
    if level > cubes.FINEST_LEVEL:
        raise ValueError(
            f"Links of {max_distance_m} m are shorter than the diagonal of the finest cube"
        )
    points = materialize(
        sites.withColumn("point", surface_point()).withColumn(
            "node", cubes.cube_key("point", level)
        )
    )
    components = connected_components(_find_linked_cubes(points, max_distance_m, level))
    clustered = balanced_join(points, components, ["node"], "left", row_id=site_id)
    return clustered.select(
        *sites.columns, coalesce("component", "node").alias("group")
    )


def _find_linked_cubes(
    points: DataFrame, max_distance_m: float, level: int
) -> DataFrame:
    """Find the cube pairs (``a``, ``b``) at ``level`` that contain a pair of points within ``max_distance_m``."""
    points = points.select("point")
    pairs = _find_nearby_cubes(points, max_distance_m, level)
    link_dfs = []
    candidate_dfs = []
    candidate_levels = []
    while True:
        status = col("verdict")
        classified = sized(
            _classify_cube_pairs(pairs, max_distance_m, level),
            compare=count_if(status == "compare"),
            split=count_if(status == "split"),
        )
        linked = classified.rows.filter(status == "linked").select("a", "b").distinct()
        link_dfs.append(linked)
        unresolved = classified.rows.join(linked, ["a", "b"], "left_anti")
        if classified.stats["compare"]:
            candidate_dfs.append(unresolved.filter(status == "compare").drop("verdict"))
            candidate_levels.append(level)
        if not classified.stats["split"]:
            break
        parents = unresolved.filter(status == "split").selectExpr(
            "a", "b", "left_cube AS left_parent", "right_cube AS right_parent"
        )
        parent_level, level = level, min(level + 2, cubes.MAX_SPLIT_LEVEL)
        left, right = (
            cubes.aggregate_by_cube(points, "point", level, parent_level, side)
            for side in ("left", "right")
        )
        pairs = parents.join(left, "left_parent").join(right, "right_parent")
    if candidate_dfs:
        link_dfs.append(
            _compared(
                points,
                reduce(DataFrame.unionByName, candidate_dfs),
                candidate_levels,
                max_distance_m,
            )
        )
    return reduce(DataFrame.unionByName, link_dfs)


def _find_nearby_cubes(
    points: DataFrame, max_distance_m: float, level: int
) -> DataFrame:
    """Pair each non-empty cube with its nearby cubes (a few hundred at most) by joining at a coarser level."""
    coarse_level = cubes.level_for_edge_length(
        max_distance_m + cubes.edge_length(level)
    )
    left, right = (
        cubes.aggregate_by_cube(points, "point", level, coarse_level, side)
        for side in ("left", "right")
    )
    probes = cubes.with_nearby_cubes(
        left, "left.centre", col("left.radius") + max_distance_m, lit(coarse_level)
    )
    pairs = probes.join(
        right,
        (col("cube") == col("right_parent")) & (col("left_cube") < col("right_cube")),
    )
    return pairs.withColumns({"a": col("left_cube"), "b": col("right_cube")})


def _classify_cube_pairs(
    pairs: DataFrame, max_distance_m: float, level: int
) -> DataFrame:
    """Prune cube pairs that are certainly out of range, and label the rest ``linked``, ``compare`` or ``split``."""
    centre_distance = chord("left.centre", "right.centre")
    radius_sum = col("left.radius") + col("right.radius")
    should_compare = (col("left.count") <= MAX_DIRECT_PAIRS / col("right.count")) | lit(
        level == cubes.MAX_SPLIT_LEVEL
    )
    status = (
        when(
            centre_distance + radius_sum <= chord_lower_bound(lit(max_distance_m)),
            "linked",
        )
        .when(should_compare, "compare")
        .otherwise("split")
    )
    return pairs.filter(centre_distance - radius_sum <= max_distance_m).select(
        "a", "b", "left_cube", "right_cube", status.alias("verdict")
    )


def _compared(
    points: DataFrame,
    candidates: DataFrame,
    levels: Sequence[int],
    max_distance_m: float,
) -> DataFrame:
    """Compare candidate cube pairs point by point and return those with a point pair within ``max_distance_m``."""
    left = points.withColumn("left_cube", cubes.explode_cube_keys("point", levels))
    right = left.toDF("other", "right_cube")
    probes = balanced_join(left, candidates, ["left_cube"], row_id=["point"])
    pairs = balanced_join(
        probes, right, ["right_cube"], row_id=["point"], table_id=["other"]
    )
    return (
        pairs.filter(is_within("point", "other", max_distance_m))
        .select("a", "b")
        .distinct()
    )
