"""DuckDB SQL equivalents of the ``search`` plans."""

from tidewell.plans.common_sql import (
    READINGS,
    STATION_READINGS,
    VALID_POSITION,
    spherical_distance,
    with_geodesic,
)

_ENDPOINT_COLUMNS = ("latitude", "longitude", "other_latitude", "other_longitude")
_OTHER_POSITION = "latitude AS other_latitude, longitude AS other_longitude"
_APPROX_DISTANCE = spherical_distance(*_ENDPOINT_COLUMNS)
_VALID_POSITION_SIGNALS = f"(FROM marine_signals WHERE {VALID_POSITION})"


def build_search_matches_sql(table: str) -> str:
    """Build a subquery that joins each signal in ``table`` to every search it matches."""
    return f"""(
        WITH placed AS MATERIALIZED (FROM {table} WHERE {VALID_POSITION}),
        circles AS MATERIALIZED (
            SELECT search_id, radius_m, period_start, period_end, {_OTHER_POSITION} FROM search_requests
            WHERE {VALID_POSITION} AND NOT isnan(radius_m)),
        sieved AS (
            FROM placed JOIN circles ON 0.99 * {_APPROX_DISTANCE} <= radius_m + 1
            WHERE timestamp BETWEEN coalesce(period_start, '-infinity') AND coalesce(period_end, 'infinity'))
        FROM {with_geodesic("sieved", *_ENDPOINT_COLUMNS)} WHERE metres <= radius_m)"""


GEODESIC_DISTANCE = f"""
    SELECT signal_id, signal.latitude, signal.longitude, metres AS distance_m
    FROM marine_signals signal
    LEFT JOIN {with_geodesic(_VALID_POSITION_SIGNALS, "latitude", "longitude", "19.0760::DOUBLE", "72.8777::DOUBLE")}
        USING (signal_id)"""

BATCH_REGION_SEARCH = f"""
    SELECT search_id, feature_type, count(*) AS signal_count,
        count(*) FILTER (isfinite(normalized_value)) AS measured_count,
        avg(normalized_value) FILTER (isfinite(normalized_value)) AS avg_value, max(timestamp) AS latest_signal
    FROM {build_search_matches_sql("marine_signals")} GROUP BY ALL"""

NEAREST_SITES = f"""
    WITH sites AS MATERIALIZED (SELECT latitude, longitude, count(*) AS signal_count FROM {READINGS} GROUP BY ALL),
    centres AS MATERIALIZED (SELECT search_id, {_OTHER_POSITION} FROM search_requests WHERE {VALID_POSITION}),
    rough AS (SELECT *, {_APPROX_DISTANCE} AS about FROM centres, sites),
    sieved AS (
        FROM rough JOIN (SELECT search_id, min(about, 5)[-1] AS fifth FROM rough GROUP BY ALL) USING (search_id)
        WHERE about <= 1.02 * fifth + 1)
    SELECT search_id,
        row_number() OVER (PARTITION BY search_id ORDER BY round(metres * 100), latitude, longitude) AS site_rank,
        latitude, longitude, metres AS distance_m, signal_count
    FROM {with_geodesic("sieved", *_ENDPOINT_COLUMNS)} QUALIFY site_rank <= 5"""

NEAREST_STATION = f"""
    WITH drifters AS MATERIALIZED (
        SELECT signal_id, latitude, longitude FROM {_VALID_POSITION_SIGNALS} WHERE feature_type = 'drifting_buoy_reading'),
    moorings AS MATERIALIZED (SELECT station_code, {_OTHER_POSITION} FROM stations WHERE {VALID_POSITION}),
    rough AS NOT MATERIALIZED (SELECT *, {_APPROX_DISTANCE} AS about FROM drifters, moorings),
    sieved AS (
        FROM rough JOIN (SELECT signal_id, min(about) AS closest FROM rough GROUP BY ALL) USING (signal_id)
        WHERE about <= 1.02 * closest + 1)
    SELECT signal_id, station_code, metres AS distance_m
    FROM drifters LEFT JOIN {with_geodesic("sieved", *_ENDPOINT_COLUMNS)} USING (signal_id)
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY round(metres * 100), station_code) = 1"""

BUOY_MATCHUPS = f"""
    WITH timely AS (
        SELECT signal_id, station_signal_id, {", ".join(_ENDPOINT_COLUMNS)},
            (epoch_us(timestamp) - epoch_us(station_time)) / 1e6 AS seconds_apart,
            normalized_value - station_value AS value_difference
        FROM {READINGS}
        JOIN (
            SELECT signal_id AS station_signal_id, timestamp AS station_time, normalized_value AS station_value,
                {_OTHER_POSITION}
            FROM {STATION_READINGS})
            ON station_time BETWEEN timestamp - INTERVAL 30 MINUTE AND timestamp + INTERVAL 30 MINUTE
        WHERE feature_type = 'drifting_buoy_reading')
    SELECT signal_id, station_signal_id, metres AS distance_m, seconds_apart, value_difference
    FROM {with_geodesic("timely", *_ENDPOINT_COLUMNS)} WHERE metres <= 50000
    QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY abs(seconds_apart), station_signal_id) = 1"""
