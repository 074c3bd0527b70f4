"""DuckDB SQL queries that compute exact results for ``profile`` jobs."""

from tidewell.plans.common_sql import READINGS, VALID_POSITION

LATEST_READINGS = f"""
    SELECT feature_type, latitude, longitude, signal_id, timestamp, normalized_value,
        count(*) OVER site AS reading_count
    FROM {READINGS} WINDOW site AS (PARTITION BY feature_type, latitude, longitude)
    QUALIFY row_number() OVER (site ORDER BY timestamp DESC, signal_id DESC) = 1"""

HEAVY_SITES = f"""
    SELECT latitude, longitude, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_signals
    FROM marine_signals WHERE {VALID_POSITION} GROUP BY latitude, longitude QUALIFY 500 * approx_count >= total_signals"""
