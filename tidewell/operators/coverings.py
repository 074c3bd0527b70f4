"""Represent the sites within a radius of a point as a few groups, to avoid enumerating every pair.

A group is the set of sites in one cube. Groups fully inside the radius are kept whole. Only those that cross the
boundary are subdivided, down to single sites if necessary. A cluster of n sites therefore needs one group per point
if it is compact, and about sqrt(n) if it is spread out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tidewell.functions.ellipsoid import chord, chord_lower_bound, is_within
from tidewell.operators import cubes
from tidewell.operators.joins import balanced_join, sized
from tidewell.operators.projection import fence


def assign_neighbour_groups(
    queries: DataFrame,
    sites: DataFrame,
    metres: float,
    on: Sequence[str],
    query_id: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Expand both inputs to one row per assigned ``group``. Both must have a ``point`` column.

    Joining the two results on ``group`` and ``on`` would yield exactly the pairs that match on ``on`` and are within
    ``metres``, without duplicates. The caller aggregates per group instead.
    """
    coarse_level = cubes.level_for_edge_length(2 * metres)
    levels = range(min(coarse_level + 4, cubes.FINEST_LEVEL), cubes.FINEST_LEVEL + 1, 2)
    # Cube keys are positive, so single-site keys are made negative to avoid collisions.
    keys = [
        *(cubes.cube_key("point", level) for level in levels),
        xxhash64("point").bitwiseOR(-(2**63)),
    ]

    pending_df = queries.withColumn("cube", cubes.cube_key("point", coarse_level))
    resolved_dfs = []
    used_keys = []
    for parent_key, key in zip([None, *keys], keys):
        if parent_key is None:
            groups = _compute_group_bounds(sites, *on, key.alias("group"))
            groups = cubes.with_nearby_cubes(
                groups, "ball.centre", col("ball.radius") + metres, lit(coarse_level)
            )
        else:
            groups = _compute_group_bounds(
                sites, *on, key.alias("group"), parent_key.alias("cube")
            )
        pairs = balanced_join(
            pending_df, groups, ["cube", *on], row_id=query_id, table_id=["group"]
        )
        classified_df = fence(
            pairs.select(
                *queries.columns,
                "group",
                _is_fully_within_radius(metres).alias("whole")
            )
        )
        overlapping = sized(
            classified_df.filter(isnotnull("whole")), open=count_if(~col("whole"))
        )
        resolved_dfs.append(overlapping.rows.filter("whole").drop("whole"))
        used_keys.append(key)
        if not overlapping.stats["open"]:
            break
        pending_df = (
            overlapping.rows.filter("NOT whole")
            .drop("whole")
            .withColumnRenamed("group", "cube")
        )
    return reduce(DataFrame.unionByName, resolved_dfs), sites.withColumn(
        "group", explode(array(*used_keys))
    )


def _compute_group_bounds(sites: DataFrame, *group_cols: Column | str) -> DataFrame:
    return sites.groupBy(*group_cols).agg(cubes.enclosing_ball("point").alias("ball"))


def _is_fully_within_radius(metres: float) -> Column:
    """Return true if a group's bounds are fully inside the radius, false if partly inside, and null if outside."""
    centre_distance = chord("point", "ball.centre")
    radius = col("ball.radius")
    return when(
        radius == 0, when(is_within("point", "ball.centre", metres), True)
    ).when(
        centre_distance - radius <= metres,
        centre_distance + radius <= chord_lower_bound(lit(metres)),
    )
