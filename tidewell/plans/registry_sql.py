"""DuckDB SQL equivalents of the ``registry`` jobs."""

from tidewell.plans.common_sql import MEASURED, MONTH

REGISTER_DATASETS = """
    SELECT request_no,
        (SELECT coalesce(max(dataset_id), 0) FROM dataset_registry) + row_number() OVER (ORDER BY request_no)
            AS dataset_id,
        source, schema_version, update_frequency, trust_level, notes
    FROM (
        SELECT request_no, source, coalesce(schema_version, '1.0') AS schema_version,
            coalesce(update_frequency, 'unknown') AS update_frequency,
            coalesce(trust_level, 'medium') AS trust_level, coalesce(notes, '') AS notes
        FROM registration_requests)
    WHERE length(source) <= 200 AND length(schema_version) <= 20 AND length(update_frequency) <= 50
        AND trust_level IN ('high', 'medium', 'low')"""

DETACH_DATASETS = """
    SELECT * REPLACE (
        if(dataset_id IN (SELECT dataset_id FROM dataset_registry WHERE trust_level = 'low'), NULL, dataset_id)
            AS dataset_id)
    FROM marine_signals"""

TRUST_WEIGHTED_TREND = f"""
    SELECT coalesce(trust_level, 'unregistered') AS trust_level, feature_type, {MONTH} AS month,
        count(*) AS reading_count, avg(normalized_value) AS avg_value,
        sum(weight * normalized_value) / sum(weight) AS weighted_avg
    FROM (SELECT *, if(isfinite(confidence_score) AND confidence_score > 0, confidence_score, NULL) AS weight
        FROM {MEASURED})
    LEFT JOIN dataset_registry USING (dataset_id)
    GROUP BY 1, 2, 3"""

SOURCE_FRESHNESS = """
    SELECT source, count(DISTINCT dataset_id) AS registration_count, count(*) FILTER (signal_id IS NULL) AS empty_count,
        first(dataset_id ORDER BY ingested_at DESC, dataset_id DESC) AS latest_dataset_id,
        count(signal_id) AS total_signals, max(timestamp) AS latest_signal,
        avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
    FROM dataset_registry
    LEFT JOIN (SELECT *, (epoch_us(created_at) - epoch_us(timestamp)) / 864e8 AS delay FROM marine_signals)
        USING (dataset_id)
    GROUP BY source"""
