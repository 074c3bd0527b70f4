"""Compute distances and bearings on the WGS84 ellipsoid, at any range, in generated JVM code.

A geodesic maps to a great circle on an auxiliary sphere (T. Vincenty, 1975). The longitude difference on that sphere
is solved with up to three Newton steps, and the residual is corrected to second order. The result is accurate to
0.1 mm up to 19,900 km, and to 30 m for nearly antipodal points.

Each step is a projection whose columns feed the next. As a single expression the formula would grow exponentially.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tidewell.functions.ellipsoid import (
    EQUATORIAL_RADIUS,
    FLATTENING,
    POLAR_RADIUS,
    SECOND_ECCENTRICITY_SQUARED,
    MIN_CURVATURE_RADIUS,
)
from tidewell.functions.values import as_column, is_valid_position
from tidewell.operators.projection import fence, quoted

Position = tuple[Column | str, Column | str]

# Distances are exact up to MAX_EXACT_METRES. Beyond that, the error is at most ANTIPODAL_ERROR metres.
MAX_EXACT_METRES = 19_900_000
ANTIPODAL_ERROR = 30

_F = f"{FLATTENING}d"

# Only paths that approach the far side of the globe need more than one Newton step.
_ONE_STEP_METRES = 10_000_000

_REDUCED_LATITUDES = [
    [
        f"(1 - {_F}) * tan(radians(_lat1)) AS _tan1",
        f"(1 - {_F}) * tan(radians(_lat2)) AS _tan2",
        "radians(180 - abs(180 - abs(_eastward))) AS _omega0",
    ],
    [
        "_tan1 / sqrt(1 + _tan1 * _tan1) AS _sin1",
        "_tan2 / sqrt(1 + _tan2 * _tan2) AS _sin2",
        "sign(90 - abs(_lat1)) / sqrt(1 + _tan1 * _tan1) AS _cos1",
        "sign(90 - abs(_lat2)) / sqrt(1 + _tan2 * _tan2) AS _cos2",
    ],
]


def _great_circle_exprs(n: int) -> list[list[str]]:
    """Build the great-circle terms for estimate ``n``: the arc and the sine of the azimuth at the equator."""
    east = f"(_cos2 * sin(_omega{n}))"
    north = f"(_cos1 * _sin2 - _sin1 * _cos2 * cos(_omega{n}))"
    return [
        [
            f"{east} AS _east{n}",
            f"sqrt({east} * {east} + {north} * {north}) AS _sin_arc{n}",
            f"_sin1 * _sin2 + _cos1 * _cos2 * cos(_omega{n}) AS _cos_arc{n}",
        ],
        [
            f"atan2(_sin_arc{n}, _cos_arc{n}) AS _arc{n}",
            f"_cos1 * _east{n} / greatest(_sin_arc{n}, 1e-12) AS _crossing{n}",
        ],
    ]


def _derivative_exprs(n: int) -> tuple[str, str]:
    """Build the derivatives of the equatorial azimuth's sine and the ellipsoidal longitude span at estimate ``n``."""
    sin_azimuth_sq = f"_crossing{n} * _crossing{n}"
    d_sin_azimuth = f"((_cos_arc{n} * (1 - {sin_azimuth_sq}) - _sin1 * _sin2) / greatest(_sin_arc{n}, 1e-12))"
    return d_sin_azimuth, f"(1 - {_F} * ({sin_azimuth_sq} + _arc{n} * {d_sin_azimuth}))"


def _newton_step_exprs(n: int) -> list[list[str]]:
    """Build the Newton step that refines estimate ``n`` of the longitude difference on the auxiliary sphere."""
    sin_azimuth, (_, d_longitude) = f"_crossing{n}", _derivative_exprs(n)
    residual = f"(_omega0 - _omega{n} + {_F} * (1 - {_F} / 4 * (1 - {sin_azimuth} * {sin_azimuth})) * {sin_azimuth} * _arc{n})"
    return [
        *_great_circle_exprs(n),
        [
            f"_omega{n} + least(pi() - _omega{n}, {residual} / {d_longitude}) AS _omega{n + 1}"
        ],
    ]


def _distance_exprs(n: int) -> list[list[str]]:
    """Build the series expansions that convert the great circle of estimate ``n`` to metres and a bearing."""
    sin_azimuth = f"_crossing{n}"
    arc = f"_arc{n}"
    sin_arc = f"_sin_arc{n}"
    cos_arc = f"_cos_arc{n}"
    d_sin_azimuth, d_longitude = _derivative_exprs(n)
    correction_metres = f"{EQUATORIAL_RADIUS}d * _miss * ({sin_azimuth} + {d_sin_azimuth} * _miss / {d_longitude} / 2)"
    return [
        *_great_circle_exprs(n),
        [f"greatest(1 - {sin_azimuth} * {sin_azimuth}, 1e-30) AS _tilt"],
        [
            f"greatest(-1, least(1, {cos_arc} - 2 * _sin1 * _sin2 / _tilt)) AS _mid",
            f"_tilt * {SECOND_ECCENTRICITY_SQUARED}d AS _u",
            f"{_F} / 16 * _tilt * (4 + {_F} * (4 - 3 * _tilt)) AS _c",
        ],
        [
            "1 + _u / 16384 * (4096 + _u * (_u * (320 - 175 * _u) - 768)) AS _a",
            "_u / 1024 * (256 + _u * (_u * (74 - 47 * _u) - 128)) AS _b",
            f"""_omega0 - _omega{n} + (1 - _c) * {_F} * {sin_azimuth}
                * ({arc} + _c * {sin_arc} * (_mid + _c * {cos_arc} * (2 * _mid * _mid - 1))) AS _miss""",
        ],
        [
            f"""abs({correction_metres} + {POLAR_RADIUS}d * _a * ({arc} - _b * {sin_arc} * (
                _mid + _b / 4 * ({cos_arc} * (2 * _mid * _mid - 1)
                - _b / 6 * _mid * (4 * {sin_arc} * {sin_arc} - 3) * (4 * _mid * _mid - 3))))) AS _metres""",
            f"""if(sin(radians(_eastward)) < 0, -1, 1) * atan2(
                _cos2 * sin(_omega{n} + _miss), _cos1 * _sin2 - _sin1 * _cos2 * cos(_omega{n} + _miss)) AS _bearing""",
        ],
    ]


def with_distance(
    df: DataFrame,
    start: Position,
    end: Position,
    name: str = "distance_m",
    bearing: str | None = None,
    exact_up_to: float = math.inf,
) -> DataFrame:
    """Add the distance in metres between two (latitude, longitude) positions, or null if either is invalid.

    ``bearing`` names an optional column for the initial bearing, in radians clockwise from north.
    Set ``exact_up_to`` to save work when longer distances will be discarded; those are then only approximate.
    Filter and select before this call, because Spark cannot push predicates or projections through it.
    """
    is_valid = is_valid_position(*start) & is_valid_position(*end)
    terms_df = df.select(
        "*",
        when(is_valid, as_column(start[0])).alias("_lat1"),
        when(is_valid, as_column(end[0])).alias("_lat2"),
        when(is_valid, as_column(end[1]) - as_column(start[1])).alias("_eastward"),
    )
    newton_steps = 1 if exact_up_to <= _ONE_STEP_METRES else 3
    newton_projections = [
        projection for n in range(newton_steps) for projection in _newton_step_exprs(n)
    ]
    for projections in (
        _REDUCED_LATITUDES + newton_projections,
        _distance_exprs(newton_steps),
    ):
        terms_df = fence(terms_df)
        for exprs in projections:
            terms_df = terms_df.selectExpr("*", *exprs)
    output_cols = [col("_metres").alias(name)] + (
        [col("_bearing").alias(bearing)] if bearing else []
    )
    return fence(terms_df.select(*map(quoted, df.columns), *output_cols))


def with_distance_to(
    df: DataFrame, latitude: float, longitude: float, exact_up_to: float = math.inf
) -> DataFrame:
    """Add ``distance_m``, the distance in metres from each row's position to a fixed point."""
    centre = lit(float(latitude)), lit(float(longitude))
    return with_distance(df, ("latitude", "longitude"), centre, exact_up_to=exact_up_to)


def within_radius(
    df: DataFrame, latitude: float, longitude: float, metres: float
) -> DataFrame:
    """Return the rows at most ``metres`` from a centre point, with their ``distance_m``.

    A bounding-box filter is pushed down to the Parquet scan, which skips most of a spatially clustered table.
    """
    candidates = df.filter(
        is_valid_position() & _bounding_box(latitude, longitude, metres)
    )
    return with_distance_to(candidates, latitude, longitude, metres).filter(
        col("distance_m") <= metres
    )


def _bounding_box(latitude: float, longitude: float, metres: float) -> Column:
    """Build a bounding-box predicate for the circle, even if it covers a pole or crosses the antimeridian."""
    lat_delta = math.degrees(metres / MIN_CURVATURE_RADIUS)
    in_lat_range = col("latitude").between(latitude - lat_delta, latitude + lat_delta)
    max_abs_lat = abs(latitude) + lat_delta
    if max_abs_lat >= 90:
        return in_lat_range
    lon_delta = math.degrees(
        metres / (EQUATORIAL_RADIUS * math.cos(math.radians(max_abs_lat)))
    )
    west = longitude - lon_delta
    east = longitude + lon_delta
    lon_col = col("longitude")
    return in_lat_range & (
        lon_col.between(west, east) | (lon_col >= west + 360) | (lon_col <= east - 360)
    )
