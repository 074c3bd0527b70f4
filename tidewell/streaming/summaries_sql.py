"""DuckDB SQL queries that reproduce the final results of the streaming jobs in ``summaries``."""

from tidewell.plans.drifters_sql import FIXES
from tidewell.plans.normalization_sql import parse_stations
from tidewell.plans.standard_sql import GRID_STATISTICS

_STATION_REPORTS = f"(FROM {parse_stations('station_feed')} WHERE timestamp IS NOT NULL AND latitude IS NOT NULL)"

STREAM_DENSITY_GRID = GRID_STATISTICS

STREAM_LATEST_POSITION = f"""
    SELECT buoy_id, row_no, timestamp, latitude, longitude, normalized_value FROM {FIXES}
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY buoy_id)"""

STREAM_STATION_HOURLY = f"""
    SELECT station_code, date_trunc('hour', timestamp) AS hour_start,
        count(*) AS reading_count, count(normalized_value) AS measured_count,
        avg(normalized_value) AS avg_value, min(normalized_value) AS min_value, max(normalized_value) AS max_value
    FROM (FROM {_STATION_REPORTS} QUALIFY row_no = min(row_no) OVER (PARTITION BY station_code, timestamp)) GROUP BY ALL"""

STREAM_STATION_SESSIONS = f"""
    WITH steps AS (
        SELECT *,
            timestamp > lag(timestamp) OVER (PARTITION BY station_code ORDER BY timestamp) + INTERVAL 24 HOUR AS opens
        FROM {_STATION_REPORTS})
    SELECT station_code, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS row_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_code ORDER BY timestamp) AS spell FROM steps)
    GROUP BY station_code, spell"""
