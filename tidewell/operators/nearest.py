"""Exact k-nearest-neighbour search at any distance, where either the origins or the targets may be very large.

Both sides are aggregated by cube. From coarse levels to fine, each origin cube keeps only the target cubes that could
contain one of its nearest targets, and settles (stops refining) once few remain. Only then are individual rows joined.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tidewell.functions.ellipsoid import (
    MAX_GEODESIC_DISTANCE,
    chord,
    arc_upper_bound,
    chord_upper_bound,
    to_lat_lon,
    arc_lower_bound,
    surface_point,
)
from tidewell.operators import cubes
from tidewell.operators.geodesic import MAX_EXACT_METRES, ANTIPODAL_ERROR, with_distance
from tidewell.operators.joins import balanced_join, sized
from tidewell.operators.projection import fence
from tidewell.session import materialize

LEVELS = range(4, cubes.MAX_SPLIT_LEVEL, 4)

# Stop refining an origin cube once it has at most this many candidate targets, or this many origin-target pairs.
SETTLED_TARGETS = 12
SETTLED_PAIRS = 2048

# Distances are ranked in whole centimetres, so a target this much further may still tie.
_TIE_TOLERANCE_METRES = 0.02


def find_nearest_candidates(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    origin_id: Sequence[str],
    target_id: Sequence[str],
) -> DataFrame:
    """Pair each origin with a small superset of its ``k`` nearest targets, including all ties, and add ``distance_m``.

    Origins need a valid ``latitude`` and ``longitude``, targets a valid ``target_latitude`` and ``target_longitude``.
    The caller ranks the candidates using its own tie-breaking rule.
    """
    output_cols = [*origins.columns, *targets.columns]
    origins = origins.withColumn("_from", surface_point())
    targets = materialize(
        targets.withColumn("_to", surface_point("target_latitude", "target_longitude"))
    )
    cube_pairs, levels = _find_candidate_cube_pairs(
        origins.select("_from"), targets.select("_to"), k
    )
    candidate_targets = balanced_join(
        targets.withColumn("target_cube", cubes.explode_cube_keys("_to", levels)),
        cube_pairs.withColumn("reach", chord_upper_bound("reach")),
        ["target_cube"],
        row_id=target_id,
        table_id=["origin_cube"],
    )
    pairs = balanced_join(
        fence(origins).withColumn(
            "origin_cube", cubes.explode_cube_keys("_from", levels)
        ),
        candidate_targets.drop("target_cube"),
        ["origin_cube"],
        row_id=origin_id,
        table_id=target_id,
    )
    candidates = pairs.filter(chord("_from", "_to") <= col("reach")).select(
        *output_cols
    )
    return with_distance(
        candidates, ("latitude", "longitude"), ("target_latitude", "target_longitude")
    )


def _find_candidate_cube_pairs(
    origins: DataFrame, targets: DataFrame, k: int
) -> tuple[DataFrame, list[int]]:
    """Return the origin-target cube pairs that remain after pruning, and the levels at which refinement stopped."""
    settled_dfs = []
    levels = []
    parent_pairs = None
    parent_level = 0
    pending_origins = origins
    pending_targets = targets
    max_chord_error = 0.0
    for level in LEVELS:
        origin_cubes = cubes.aggregate_by_cube(
            pending_origins, "_from", level, parent_level, "origin"
        )
        target_cubes = cubes.aggregate_by_cube(
            pending_targets, "_to", level, parent_level, "target"
        )
        if parent_pairs is None:
            # Only about 700 first-level cubes intersect the Earth's surface, so this join is small for any input.
            pairs = origin_cubes.join(
                target_cubes, col("origin_parent") == col("target_parent")
            )
        else:
            pairs = origin_cubes.join(parent_pairs, "origin_parent").join(
                target_cubes, "target_parent"
            )
        bounded_pairs = (
            _with_geodesic_bounds(pairs)
            if max_chord_error > cubes.edge_length(level)
            else _with_chord_bounds(pairs)
        )
        chord_error = when(
            ~col("settled"), arc_upper_bound(chord_upper_bound("reach")) - col("reach")
        )
        pruned = sized(
            _prune_cube_pairs(bounded_pairs, k, level == LEVELS[-1]),
            open=count(chord_error),
            chord_doubt=F.max(chord_error),
        )
        settled_dfs.append(pruned.rows.filter("settled").drop("settled"))
        if pruned.count > pruned.stats["open"]:
            levels.append(level)
        if not pruned.stats["open"]:
            break
        pending_pairs = pruned.hinted().filter("NOT settled")
        parent_level = level
        max_chord_error = pruned.stats["chord_doubt"]
        parent_pairs = pending_pairs.selectExpr(
            "origin_cube AS origin_parent", "target_cube AS target_parent"
        )
        if pruned.small:
            pending_origins = origins.join(
                parent_pairs,
                cubes.cube_key("_from", level) == col("origin_parent"),
                "left_semi",
            )
            pending_targets = targets.join(
                parent_pairs,
                cubes.cube_key("_to", level) == col("target_parent"),
                "left_semi",
            )
    return reduce(DataFrame.unionByName, settled_dfs), levels


def _with_chord_bounds(pairs: DataFrame) -> DataFrame:
    """Add lower (``least``) and upper (``most``) bounds on each cube pair's origin-target distance, in metres."""
    centre_distance = chord("origin.centre", "target.centre")
    margin = col("origin.radius") + col("target.radius")
    return pairs.withColumns(
        {
            "least": arc_lower_bound(centre_distance - margin),
            "most": arc_upper_bound(centre_distance + margin),
        }
    )


def _with_geodesic_bounds(pairs: DataFrame) -> DataFrame:
    """Add the more expensive geodesic distance bounds, for small, distant cubes where chord bounds are too loose."""
    distances_df = with_distance(
        pairs, to_lat_lon("origin.centre"), to_lat_lon("target.centre")
    )
    # Pad the radii: centres lie slightly below the surface, and the surface distance slightly exceeds the radius.
    centre_distance = col("distance_m")
    margin = 1.01 * (col("origin.radius") + col("target.radius"))
    margin += when(centre_distance > MAX_EXACT_METRES, 2 * ANTIPODAL_ERROR).otherwise(0)
    return distances_df.withColumns(
        {"least": centre_distance - margin, "most": centre_distance + margin}
    )


def _prune_cube_pairs(
    bounded_pairs: DataFrame, k: int, is_last_level: bool
) -> DataFrame:
    """Keep the target cubes within an origin cube's ``reach``, the radius that contains k targets for every origin."""
    cube_window = Window.partitionBy("origin_cube")
    candidates = (
        bounded_pairs.withColumns(
            {"origins": col("origin.count"), "targets": col("target.count")}
        )
        .withColumn("enough", F.sum("targets").over(cube_window.orderBy("most")) >= k)
        .withColumn(
            "reach",
            F.min(
                when(col("enough"), col("most")).otherwise(MAX_GEODESIC_DISTANCE)
            ).over(cube_window),
        )
        .withColumn("reach", col("reach") + _TIE_TOLERANCE_METRES)
        .filter("least <= reach")
    )
    target_count = F.sum("targets").over(cube_window)
    is_settled = (
        (target_count <= SETTLED_TARGETS)
        | (target_count <= SETTLED_PAIRS / col("origins"))
        | lit(is_last_level)
    )
    return candidates.select(
        "origin_cube", "target_cube", "reach", is_settled.alias("settled")
    )
