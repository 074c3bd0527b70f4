"""DuckDB SQL equivalents of the ``publishing`` jobs."""

from tidewell.plans.common_sql import VALID_POSITION

CLUSTERED_LAYOUT = "SELECT * FROM marine_signals"

GEOJSON_EXPORT = f"""
    SELECT signals.* EXCLUDE (geom) REPLACE (
            if(isfinite(normalized_value), normalized_value, NULL) AS normalized_value,
            if(isfinite(confidence_score), confidence_score, NULL) AS confidence_score),
        source, trust_level
    FROM marine_signals signals LEFT JOIN dataset_registry USING (dataset_id) WHERE {VALID_POSITION}"""
