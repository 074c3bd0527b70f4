"""DuckDB SQL equivalents of the ``outliers`` jobs."""

from tidewell.plans.common_sql import MEASURED, READINGS

SEASONAL_ANOMALIES = f"""
    SELECT signal_id, feature_type, normalized_value, avg(normalized_value) OVER peers AS baseline_mean,
        stddev_samp(normalized_value) OVER peers AS baseline_stddev,
        (normalized_value - baseline_mean) / baseline_stddev AS z_score
    FROM {READINGS}
    WINDOW peers AS (PARTITION BY feature_type, floor(latitude), floor(longitude), month(timestamp))
    QUALIFY min(normalized_value) OVER peers < max(normalized_value) OVER peers AND abs(z_score) > 2"""

ITERATED_ANOMALIES = f"""
    WITH RECURSIVE clips AS (
        SELECT signal_id, feature_type, normalized_value, 0::BIGINT AS round_no, 0::DOUBLE AS z_score FROM {MEASURED}
        UNION ALL
        FROM (
            SELECT signal_id, feature_type, normalized_value, round_no + 1,
                (normalized_value - avg(normalized_value) OVER kind)
                    / nullif(stddev_samp(normalized_value) OVER kind, 0) AS z
            FROM clips WHERE abs(z_score) <= 3 WINDOW kind AS (PARTITION BY feature_type))
        QUALIFY max(abs(z)) OVER (PARTITION BY feature_type) > 3)
    FROM clips WHERE abs(z_score) > 3"""
