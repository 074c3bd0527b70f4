"""DuckDB SQL equivalent of the ``trend_table`` job, implemented as a full recomputation."""

from tidewell.plans.common_sql import MONTH
from tidewell.plans.integrity_sql import UNIQUE_KEY_CHECK

REFRESH_MONTHLY_TREND = f"""
    SELECT feature_type, {MONTH} AS month, count(*) AS reading_count, count(row_no) AS added_count,
        avg(normalized_value) AS avg_value, stddev_samp(normalized_value) AS stddev_value
    FROM (
        FROM marine_signals
        UNION ALL BY NAME FROM staged_signals JOIN ({UNIQUE_KEY_CHECK}) USING (row_no) WHERE status = 'new')
    WHERE isfinite(normalized_value) AND timestamp IS NOT NULL AND feature_type IS NOT NULL GROUP BY ALL"""
