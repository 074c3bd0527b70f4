"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

The SQL says what each job returns in the plainest way, by brute force where need be. It shares no logic with the jobs.
"""

from tidewell.functions.text import MISSING_MARKERS

KEY_COLUMNS = "source_id, timestamp, latitude, longitude, feature_type"
NORMALIZED_COLUMNS = (
    "source_id, timestamp, latitude, longitude, geom, feature_type, normalized_value, source_reference, dataset_id,"
    " confidence_score"
)

VALID_POSITION = "abs(latitude) <= 90 AND abs(longitude) <= 180"
MEASURED = "(FROM marine_signals WHERE isfinite(normalized_value))"
READINGS = (
    f"(FROM marine_signals WHERE isfinite(normalized_value) AND {VALID_POSITION})"
)
WELL_READINGS = f"(FROM {READINGS} WHERE feature_type = 'groundwater_level')"
STATION_READINGS = (
    f"(FROM {READINGS} WHERE feature_type = 'meteorological_buoy_reading')"
)
CELL = "floor(latitude)::BIGINT AS lat_grid, floor(longitude)::BIGINT AS lon_grid"
MONTH = "date_trunc('month', timestamp)::TIMESTAMP"

SEASONS = [
    f"{season}monsoon_{year}"
    for year in range(2015, 2023)
    for season in ("pre", "post")
]

_FLATTENING = "(1 / 298.257223563::DOUBLE)"


def number(text: str) -> str:
    """Finite decimal text as a double, else null."""
    value = f"try_cast(trim({text}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def null_if_missing(text: str) -> str:
    """Text, or null for a missing marker."""
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def round_half_up(value: str, places: int = 3) -> str:
    """A double at 15 significant digits, rounded with halves away from zero."""
    return f"round(printf('%.14e', {value})::DECIMAL(38, 20), {places})::DOUBLE"


def spherical_distance(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The distance on a sphere, within 0.6% of the geodesic; a cheap first sieve."""
    haversine = (
        f"sin(radians({lat2} - {lat1}) / 2) ** 2"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2"
    )
    return f"12742000 * asin(sqrt(least({haversine}, 1)))"


def with_geodesic(rows: str, lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """A relation of valid positions, with their ``metres`` and ``bearing``: Vincenty's equations, by bisection."""
    f = _FLATTENING

    def arc(omega: str) -> str:
        east = f"(_c2 * sin({omega}))"
        north = f"(_c1 * _s2 - _s1 * _c2 * cos({omega}))"
        sine = f"sqrt({east} ** 2 + {north} ** 2)"
        cosine = f"_s1 * _s2 + _c1 * _c2 * cos({omega})"
        return f"""[{{e: {east}, n: {north}, s: {sine}, c: {cosine}}}]
            .apply(lambda v: struct_insert(v, g := atan2(v.s, v.c), a := _c1 * v.e / greatest(v.s, 1e-12)))
            .apply(lambda v: struct_insert(v, t := greatest(1 - v.a * v.a, 1e-30)))
            .apply(lambda v: struct_insert(v,
                m := least(1, greatest(-1, v.c - 2 * _s1 * _s2 / v.t)),
                k := {f} / 16 * v.t * (4 + {f} * (4 - 3 * v.t))))"""

    middle = "((span[1] + span[2]) / 2)"
    wanted = f"_l + (1 - v.k) * {f} * v.a * (v.g + v.k * v.s * (v.m + v.k * v.c * (2 * v.m * v.m - 1)))"
    return f"""(
        WITH _reduced AS MATERIALIZED (
            SELECT *,
                sin(atan((1 - {f}) * tan(radians({lat1})))) AS _s1, sin(atan((1 - {f}) * tan(radians({lat2})))) AS _s2,
                if(abs({lat1}) = 90, 0, cos(atan((1 - {f}) * tan(radians({lat1}))))) AS _c1,
                if(abs({lat2}) = 90, 0, cos(atan((1 - {f}) * tan(radians({lat2}))))) AS _c2,
                radians(least(abs({lon2} - {lon1}), 360 - abs({lon2} - {lon1}))) AS _l,
                if(sin(radians({lon2} - {lon1})) < 0, -1, 1) AS _side
            FROM {rows}),
        _solved AS MATERIALIZED (
            SELECT *, list_reduce(
                range(60).apply(lambda step: [_l, least(1.01 * _l, pi())]),
                lambda span, unused: if({arc(middle)}.apply(lambda v: {wanted})[1] > {middle},
                                        [{middle}, span[2]], [span[1], {middle}]))[1] AS _omega
            FROM _reduced),
        _arcs AS MATERIALIZED (SELECT *, {arc("_omega")}[1] AS _v FROM _solved),
        _series AS (
            SELECT *, _v.t * (1 / (1 - {f}) ** 2 - 1) AS _u,
                1 + _u / 16384 * (4096 + _u * (-768 + _u * (320 - 175 * _u))) AS _a,
                _u / 1024 * (256 + _u * (-128 + _u * (74 - 47 * _u))) AS _b
            FROM _arcs)
        SELECT COLUMNS('^[^_]'),
            6378137 * (1 - {f}) * _a * (_v.g - _b * _v.s * (_v.m + _b / 4 * (_v.c * (2 * _v.m ** 2 - 1)
                - _b / 6 * _v.m * (4 * _v.s ** 2 - 3) * (4 * _v.m ** 2 - 3)))) AS metres,
            _side * atan2(_v.e, _v.n) AS bearing
        FROM _series)"""
