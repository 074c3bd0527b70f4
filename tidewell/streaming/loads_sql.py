"""DuckDB SQL queries that reproduce the final results of the streaming jobs in ``loads``."""

from tidewell.plans.common_sql import KEY_COLUMNS
from tidewell.plans.normalization_sql import NORMALIZE_DRIFTING, NORMALIZE_STATION
from tidewell.plans.staging_sql import VALIDATED_STAGED

STREAM_INGEST_BUOYS = (
    f"SELECT * FROM ({NORMALIZE_DRIFTING}) UNION ALL ({NORMALIZE_STATION})"
)

STREAM_APPEND_SIGNALS = f"""
    WITH checked AS {VALIDATED_STAGED},
    duplicates AS (
        SELECT row_no FROM checked JOIN marine_signals USING ({KEY_COLUMNS})
        UNION SELECT later.row_no FROM checked later JOIN checked earlier USING ({KEY_COLUMNS})
        WHERE earlier.row_no < later.row_no AND NOT earlier.invalid)
    SELECT row_no,
        CASE WHEN invalid THEN 'invalid' WHEN row_no IN (FROM duplicates) THEN 'duplicate'
            ELSE 'appended' END AS outcome
    FROM checked"""
