"""Match sites to the nodes of a latitude-longitude grid arithmetically, without a join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
)

from tidewell.functions.ellipsoid import MIN_CURVATURE_RADIUS, is_within, surface_point
from tidewell.operators.projection import fence
from tidewell.schema import POSITION

NODE_COLUMNS = ["node_latitude", "node_longitude"]


def with_nodes_in_radius(
    sites: DataFrame, nodes_per_degree: int, metres: float
) -> DataFrame:
    """Return one row per site and grid node within ``metres``, adding ``NODE_COLUMNS``, ``point`` and ``node``."""
    candidates = _with_nodes_in_bounding_box(
        sites.withColumn("point", surface_point()), nodes_per_degree, metres
    )
    return fence(
        candidates.withColumn("node", surface_point(*NODE_COLUMNS)), "node"
    ).filter(is_within("point", "node", metres))


def _with_nodes_in_bounding_box(
    sites: DataFrame, nodes_per_degree: int, metres: float
) -> DataFrame:
    """Return one row per node in each site's bounding box, which wraps at the antimeridian and widens near a pole."""
    latitude, longitude = map(col, POSITION)
    lat_delta = math.degrees(metres / MIN_CURVATURE_RADIUS)
    max_abs_lat = least(F.abs(latitude) + lat_delta, lit(90.0))
    lon_delta = least(lat_delta / cos(radians(max_abs_lat)), lit(180.0))
    south = ceil(greatest(latitude - lat_delta, lit(-90.0)) * nodes_per_degree)
    north = floor(least(latitude + lat_delta, lit(90.0)) * nodes_per_degree)
    antimeridian_index = 180 * nodes_per_degree
    west = ceil((longitude - lon_delta) * nodes_per_degree)
    east = least(
        floor((longitude + lon_delta) * nodes_per_degree),
        west + 2 * antimeridian_index - 1,
    )
    wrapped_index = (
        pmod(col("column") + antimeridian_index, lit(2 * antimeridian_index))
        - antimeridian_index
    )
    return (
        sites.withColumn("row", explode(sequence(south, north)))
        .withColumn("column", explode(sequence(west, east)))
        .withColumns(
            {
                "node_latitude": col("row") / nodes_per_degree,
                "node_longitude": wrapped_index / nodes_per_degree,
            }
        )
        .drop("row", "column")
    )
