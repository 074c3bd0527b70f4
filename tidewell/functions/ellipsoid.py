"""WGS84 ellipsoid geometry in Earth-centred, Earth-fixed (ECEF) Cartesian coordinates.

A *point* is a struct of ``x``, ``y`` and ``z`` in metres. ECEF needs no special handling of the poles or antimeridian,
and the straight-line (*chord*) distance between two points costs one square root. Spatial joins therefore compare
chord lengths and fall back to geodesic distance only when the chord is inconclusive.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    degrees,
    expr,
    hypot,
    least,
    lit,
    sin,
    when,
)

from tidewell.functions.values import as_column

# The defining constants of WGS84.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563

POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQUARED = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)

# Bounds on the radius of curvature, and an upper bound on the geodesic distance between any two points.
MIN_CURVATURE_RADIUS = 6_335_000.0
MAX_CURVATURE_RADIUS = 6_400_000.0
MAX_GEODESIC_DISTANCE = 20_004_000.0

# ``short_distance`` is accurate to 0.1 mm up to this distance.
SHORT_RANGE = 300_000.0

AXES = ("x", "y", "z")


def surface_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert latitude and longitude columns in degrees to an ECEF point on the ellipsoid."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    normal_radius = f"{EQUATORIAL_RADIUS}d / sqrt(1 - {ECCENTRICITY_SQUARED}d * sin({lat_rad}) * sin({lat_rad}))"
    factors = {
        "x": f"cos({lat_rad}) * cos({lon_rad})",
        "y": f"cos({lat_rad}) * sin({lon_rad})",
        "z": f"{1 - ECCENTRICITY_SQUARED}d * sin({lat_rad})",
    }
    # Non-nullable coordinates avoid null checks in downstream expressions, which halves the generated code.
    coordinates = (
        f"coalesce({normal_radius} * {factor}, double('NaN')) AS {axis}"
        for axis, factor in factors.items()
    )
    return expr(f"struct({', '.join(coordinates)})")


def to_lat_lon(point: str) -> tuple[Column, Column]:
    """Return the latitude and longitude of a point column. The point must be on or just below the surface."""
    x, y, z = (col(f"{point}.{axis}") for axis in AXES)
    return degrees(atan2(z, hypot(x, y) * (1 - ECCENTRICITY_SQUARED))), degrees(
        atan2(y, x)
    )


def chord(point: str, other: str) -> Column:
    """Return the Euclidean distance between two point columns. It never exceeds their geodesic distance."""
    return expr(_chord_length_sql(point, other))


def short_distance(point: str, other: str) -> Column:
    """Return the geodesic distance between two point columns that are within ``SHORT_RANGE`` of each other."""
    chord_length = _chord_length_sql(point, other)
    diameter = _curvature_diameter_sql(
        point, other, f"({point}.z - {other}.z) / greatest({chord_length}, 1e-9)"
    )
    return expr(f"{diameter} * asin({chord_length} / {diameter})")


def is_within(point: str, other: str, metres: float) -> Column:
    """Return whether the geodesic distance between two point columns is at most ``metres``."""
    if not 0 < metres <= SHORT_RANGE:
        raise ValueError(
            f"Neighbour searches reach further than 0 and at most {SHORT_RANGE:,.0f} m, not {metres:,} m"
        )
    direction_z = f"least(abs({point}.z - {other}.z), {float(metres)}d) * {1 / metres}d"
    diameter = _curvature_diameter_sql(point, other, direction_z)
    return expr(
        f"{_chord_length_sql(point, other)} <= {diameter} * sin({float(metres)}d / {diameter})"
    )


def chord_lower_bound(metres: Column | str) -> Column:
    """Return the chord length up to which points are guaranteed to be within ``metres`` of each other."""
    return _arc_to_chord(metres, MIN_CURVATURE_RADIUS) - 1e-6


def chord_upper_bound(metres: Column | str) -> Column:
    """Return the chord length above which points are guaranteed to be more than ``metres`` apart."""
    return _arc_to_chord(metres, MAX_CURVATURE_RADIUS) + 1e-6


def arc_lower_bound(chord_length: Column | str) -> Column:
    """Return a lower bound on the geodesic distance for the given chord length."""
    return (
        2
        * MAX_CURVATURE_RADIUS
        * asin(as_column(chord_length) / (2 * MAX_CURVATURE_RADIUS))
    )


def arc_upper_bound(chord_length: Column | str) -> Column:
    """Return an upper bound on the geodesic distance for the given chord length."""
    chord_length = as_column(chord_length)
    diameter = 2 * MIN_CURVATURE_RADIUS
    return when(
        chord_length < diameter, diameter * asin(chord_length / diameter)
    ).otherwise(MAX_GEODESIC_DISTANCE)


def _chord_length_sql(point: str, other: str) -> str:
    deltas = (f"({point}.{axis} - {other}.{axis})" for axis in AXES)
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def _curvature_diameter_sql(point: str, other: str, direction_z: str) -> str:
    """Build SQL for the diameter of the circular arc that approximates a short geodesic.

    The arc matches the ellipsoid's curvature at the geodesic's midpoint and along its direction. ``direction_z`` gives
    that direction as the polar-axis component of the unit chord vector.
    """
    ep2 = SECOND_ECCENTRICITY_SQUARED
    z_sum = f"({point}.z + {other}.z)"
    normal_diameter = (
        f"sqrt({4 * EQUATORIAL_RADIUS**2}d + {ep2 * (1 + ep2)}d * {z_sum} * {z_sum})"
    )
    return f"({normal_diameter} / (1 + {ep2}d * ({direction_z}) * ({direction_z})))"


def _arc_to_chord(metres: Column | str, radius: float) -> Column:
    return (
        2
        * radius
        * sin(least(as_column(metres), lit(MAX_GEODESIC_DISTANCE)) / (2 * radius))
    )
