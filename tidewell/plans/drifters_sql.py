"""DuckDB reference queries for ``drifters``."""

from tidewell.plans.common_sql import CELL, VALID_POSITION, with_geodesic
from tidewell.plans.normalization_sql import parse_drifters

FIXES = f"""(
    FROM {parse_drifters("drifter_feed")} WHERE buoy_id IS NOT NULL AND timestamp IS NOT NULL AND {VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY buoy_id, timestamp ORDER BY row_no) = 1)"""

_ENDPOINT_COLUMNS = ("latitude", "longitude", "to_latitude", "to_longitude")
_CONSECUTIVE_FIXES = f"""(
    SELECT *, lead(latitude) OVER track AS to_latitude, lead(longitude) OVER track AS to_longitude,
        epoch(lead(timestamp) OVER track) - epoch(timestamp) AS duration
    FROM {FIXES} WINDOW track AS (PARTITION BY buoy_id ORDER BY timestamp) QUALIFY duration IS NOT NULL)"""
LEGS = f"(SELECT *, metres / duration AS speed FROM {with_geodesic(_CONSECUTIVE_FIXES, *_ENDPOINT_COLUMNS)})"
_TRACKS = f"""(
    SELECT buoy_id, count(*) AS fix_count, min(timestamp) AS first_fix, max(timestamp) AS last_fix,
        arg_min(latitude, timestamp) AS latitude, arg_min(longitude, timestamp) AS longitude,
        arg_max(latitude, timestamp) AS to_latitude, arg_max(longitude, timestamp) AS to_longitude
    FROM {FIXES} GROUP BY buoy_id)"""

DRIFTER_TRACKS = f"""
    SELECT buoy_id, fix_count, first_fix, last_fix, coalesce(travelled, 0) AS path_m, metres AS displacement_m,
        max_speed
    FROM {with_geodesic(_TRACKS, *_ENDPOINT_COLUMNS)}
    LEFT JOIN (SELECT buoy_id, sum(metres) AS travelled, max(speed) AS max_speed FROM {LEGS} GROUP BY ALL)
        USING (buoy_id)"""

SURFACE_CURRENTS = f"""
    SELECT {CELL}, count(*) AS leg_count, avg(speed) AS avg_speed,
        avg(speed * sin(bearing)) AS east_speed, avg(speed * cos(bearing)) AS north_speed
    FROM {LEGS} WHERE duration <= 6 * 3600 AND speed <= 3 GROUP BY ALL"""
