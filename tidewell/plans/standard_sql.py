"""DuckDB SQL equivalents of the ``standard`` plans."""

from tidewell.plans.common_sql import (
    CELL,
    MEASURED,
    MONTH,
    READINGS,
    VALID_POSITION,
    round_half_up,
    with_geodesic,
)

_IN_PERIOD = f"(FROM marine_signals WHERE timestamp BETWEEN '2020-01-01' AND '2022-12-31' AND {VALID_POSITION})"

PROXIMITY_SEARCH = f"""
    SELECT signal_id, source_id, feature_type, normalized_value, timestamp, latitude, longitude,
        round_even(metres / 1000, 0) AS distance_km
    FROM {with_geodesic(READINGS, "latitude", "longitude", "19.0760::DOUBLE", "72.8777::DOUBLE")}
    WHERE metres <= 1000000 AND geom IS NOT NULL ORDER BY distance_km"""

REGION_PERIOD = f"""
    SELECT * EXCLUDE (metres, bearing)
    FROM {with_geodesic(_IN_PERIOD, "latitude", "longitude", "19.07::DOUBLE", "72.87::DOUBLE")}
    WHERE metres <= 50000 AND geom IS NOT NULL"""

GRID_STATISTICS = f"""
    SELECT {CELL}, feature_type, count(*) AS signal_count,
        avg(normalized_value) AS avg_value, min(normalized_value) AS min_value, max(normalized_value) AS max_value
    FROM {MEASURED} WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL"""

DENSITY_GRID = f"""
    SELECT * REPLACE (
        {round_half_up("avg_value")} AS avg_value, {round_half_up("min_value")} AS min_value, {round_half_up("max_value")} AS max_value)
    FROM ({GRID_STATISTICS}) ORDER BY signal_count DESC"""

MONTHLY_TREND = f"""
    SELECT feature_type, {MONTH} AS month, count(*) AS reading_count,
        {round_half_up("avg(normalized_value)")} AS avg_value, {round_half_up("stddev_samp(normalized_value)")} AS stddev_value
    FROM {MEASURED} GROUP BY ALL ORDER BY feature_type, month"""

REGISTRY_OVERVIEW = """
    SELECT dataset_id, source, trust_level, update_frequency, ingested_at,
        count(signal_id) AS total_signals, min(timestamp) AS earliest_signal, max(timestamp) AS latest_signal
    FROM dataset_registry LEFT JOIN marine_signals USING (dataset_id) GROUP BY ALL ORDER BY dataset_id"""

FEATURE_DISTRIBUTION = "SELECT feature_type, count(*) AS count FROM marine_signals GROUP BY ALL ORDER BY 2 DESC"

DAILY_COUNTS = "SELECT timestamp::DATE AS date, count(*) AS signals FROM marine_signals GROUP BY ALL ORDER BY 1"

ANOMALY_THRESHOLD = f"""(
    SELECT greatest(avg(normalized_value), min(normalized_value)) + 2 * stddev_samp(normalized_value)
    FROM {MEASURED})"""

ANOMALIES = f"SELECT * FROM {MEASURED} WHERE normalized_value > {ANOMALY_THRESHOLD}"

HIGH_CONFIDENCE = "SELECT * FROM marine_signals WHERE NOT isnan(confidence_score) AND confidence_score > 0.85::DOUBLE"

_ANALYSES = {
    "proximity_search": PROXIMITY_SEARCH,
    "density_grid": DENSITY_GRID,
    "monthly_trend": MONTHLY_TREND,
    "registry_overview": REGISTRY_OVERVIEW,
    "region_period": REGION_PERIOD,
    "feature_distribution": FEATURE_DISTRIBUTION,
    "daily_counts": DAILY_COUNTS,
    "anomalies": ANOMALIES,
    "high_confidence": HIGH_CONFIDENCE,
}

ANALYSIS_SUITE = " UNION ALL ".join(
    f"SELECT '{name}' AS query_name, count(*) AS row_count FROM ({query})"
    for name, query in _ANALYSES.items()
)
