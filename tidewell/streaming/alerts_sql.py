"""DuckDB SQL queries that reproduce the final results of the ``alerts`` streams."""

from tidewell.plans.search_sql import build_search_matches_sql
from tidewell.plans.standard_sql import ANOMALY_THRESHOLD

STREAM_ANOMALY_ALERTS = f"""
    SELECT * FROM (
        SELECT row_no, source_id, timestamp, feature_type, normalized_value, {ANOMALY_THRESHOLD} AS threshold
        FROM staged_signals)
    WHERE isfinite(normalized_value) AND normalized_value > threshold"""

STREAM_AREA_WATCH = f"""
    SELECT search_id, load_id, count(*) AS signal_count, max(timestamp) AS latest_signal
    FROM {build_search_matches_sql("staged_signals")} GROUP BY ALL"""
