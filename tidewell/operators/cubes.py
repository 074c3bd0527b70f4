"""A hierarchical spatial index of cubes that turns spatial joins into equi-joins.

Level 0 is a single cube containing the Earth. Each level halves the edge length, down to 16 metres at level 20.
Searches may subdivide densely populated cubes further, down to centimetres.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from tidewell.functions.ellipsoid import AXES

ROOT_EDGE = 2.0**24
FINEST_LEVEL = 20
MAX_SPLIT_LEVEL = 30


def edge_length(level: int) -> float:
    """Return the cube edge length at ``level``, in metres."""
    return ROOT_EDGE / 2**level


def level_for_edge_length(metres: float) -> int:
    """Return the finest level whose edge length is at least ``metres``."""
    return max(
        0, math.floor(math.log2(ROOT_EDGE / max(metres, edge_length(FINEST_LEVEL))))
    )


def cube_key(point_col: str, level: int) -> Column:
    """Return the key of the cube containing the point. Keys are unique across all levels."""
    indexes = [_index(f"{point_col}.{axis}", str(level)) for axis in AXES]
    if level > FINEST_LEVEL:
        # These indexes do not fit in one long, so hash them. Setting the sign bit avoids collisions with packed keys.
        return expr(f"xxhash64({level}, {', '.join(indexes)}) | shiftleft(1L, 63)")
    return expr(_pack_key(str(level), indexes))


def explode_cube_keys(point_col: str, levels: Sequence[int]) -> Column:
    """Return a generator expression that emits the point's cube key at each of ``levels``."""
    return explode(
        array(*(cube_key(point_col, level) for level in levels)).cast("array<long>")
    )


def with_nearby_cubes(
    df: DataFrame, point_col: str, radius: Column, level: Column
) -> DataFrame:
    """Explode each row into one per ``cube`` at ``level`` that could contain anything within ``radius`` of its point.

    If the edge length is at least ``radius``, this yields at most 27 cubes per row.
    """
    exploded_df = df.withColumns({"_reach": radius, "_level": level.cast("int")})
    for axis in AXES:
        min_index = f"greatest({_index(f'{point_col}.{axis} - _reach', '_level')}, 0)"
        max_index = f"least({_index(f'{point_col}.{axis} + _reach', '_level')}, shiftleft(1L, _level) - 1)"
        exploded_df = exploded_df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS _{axis}"
        )
    return exploded_df.select(
        *df.columns,
        expr(_pack_key("_level", [f"_{axis}" for axis in AXES])).alias("cube"),
    )


def enclosing_ball(point_col: str) -> Column:
    """Aggregate points into a struct with their bounding sphere's ``centre`` and ``radius``, and their ``count``."""
    spans = [f"(max({point_col}.{axis}) - min({point_col}.{axis}))" for axis in AXES]
    centre = ", ".join(
        f"coalesce(min({point_col}.{axis}) + max({point_col}.{axis}), 0) * 0.5d AS {axis}"
        for axis in AXES
    )
    radius = f"sqrt({' + '.join(f'{span} * {span}' for span in spans)}) / 2"
    return expr(
        f"struct(struct({centre}) AS centre, {radius} AS radius, count(*) AS count)"
    )


def aggregate_by_cube(
    points: DataFrame, point_col: str, level: int, parent_level: int, side: str
) -> DataFrame:
    """Return one row per non-empty cube: ``<side>_cube``, ``<side>_parent``, and the bounding sphere as ``<side>``."""
    cube_keys = cube_key(point_col, level).alias(f"{side}_cube"), cube_key(
        point_col, parent_level
    ).alias(f"{side}_parent")
    return points.groupBy(*cube_keys).agg(enclosing_ball(point_col).alias(side))


def _index(coordinate: str, level: str) -> str:
    return f"floor(({coordinate} + {ROOT_EDGE / 2}d) * ({1 / ROOT_EDGE}d * shiftleft(1L, {level})))"


def _pack_key(level: str, indexes: Sequence[str]) -> str:
    """Build SQL that packs three indexes after a leading 1 bit, whose position encodes the level."""
    key = "1L"
    for index in indexes:
        key = f"(shiftleft({key}, {level}) | {index})"
    return key
