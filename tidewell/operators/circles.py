"""Point-in-circle spatial joins, supporting radii from zero to the whole globe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    floor,
    isnan,
    least,
    lit,
    log2,
    when,
)

from tidewell.functions.ellipsoid import (
    chord,
    chord_lower_bound,
    chord_upper_bound,
    surface_point,
)
from tidewell.operators import cubes
from tidewell.operators.geodesic import with_distance
from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.operators.projection import fence, filter_located


def index_circles(circles: DataFrame) -> SizedTable:
    """Index each circle (``latitude``, ``longitude``, ``radius_m``) by the up to 27 similar-sized cubes it intersects.

    Circles without a valid centre and radius cannot match and are dropped. Only every second level is used, since each
    level in use costs one lookup per row.
    """
    radius = col("radius_m")
    valid_circles = filter_located(circles).filter((radius >= 0) & ~isnan(radius))
    with_bounds = valid_circles.withColumns(
        {
            "_centre": surface_point(),
            "_inner": chord_lower_bound(radius),
            "_outer": chord_upper_bound(radius),
        }
    ).withColumnsRenamed(
        {"latitude": "_centre_latitude", "longitude": "_centre_longitude"}
    )
    level = least(
        2 * floor(log2(cubes.ROOT_EDGE / col("_outer")) / 2), lit(cubes.FINEST_LEVEL)
    ).cast("int")
    indexed = cubes.with_nearby_cubes(
        fence(with_bounds), "_centre", col("_outer"), level
    )
    return sized(indexed, level_bits=bit_or(call_function("shiftleft", lit(1), level)))


def join_circles(
    df: DataFrame,
    index: SizedTable,
    row_id: Sequence[str],
    circle_id: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Join each row to every indexed circle that contains it and satisfies the optional ``condition``.

    Chord bounds resolve nearly every pair. The geodesic distance is computed only near a circle's boundary.
    """
    levels = [
        level
        for level in range(cubes.FINEST_LEVEL + 1)
        if (index.stats["level_bits"] or 0) >> level & 1
    ]
    points = fence(filter_located(df).withColumn("_point", surface_point()))
    probes = points.withColumn("cube", cubes.explode_cube_keys("_point", levels))
    chord_length = chord("_point", "_centre")
    candidates = balanced_join(
        probes, index, ["cube"], row_id=row_id, table_id=circle_id
    ).filter(chord_length <= col("_outer"))
    if condition is not None:
        candidates = candidates.filter(condition)
    output_cols = [
        *df.columns,
        *(
            name
            for name in index.rows.columns
            if name != "cube" and not name.startswith("_")
        ),
    ]
    latitude_if_borderline = when(
        chord_length > col("_inner"), col("_centre_latitude")
    ).alias("_rim_latitude")
    distances = with_distance(
        candidates.select(*output_cols, latitude_if_borderline, "_centre_longitude"),
        ("latitude", "longitude"),
        ("_rim_latitude", "_centre_longitude"),
        name="_rim_distance",
    )
    return distances.filter(
        coalesce(col("_rim_distance") <= col("radius_m"), lit(True))
    ).select(*output_cols)
