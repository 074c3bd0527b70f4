"""DuckDB SQL equivalents of the ``staging`` plans."""

from tidewell.plans.common_sql import KEY_COLUMNS

VALIDATED_STAGED = """(
    SELECT *, timestamp IS NULL OR feature_type IS NULL OR (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE
        OR (length(feature_type) > 100 OR length(source_id) > 200 OR length(source_reference) > 200) IS TRUE
        OR (dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT dataset_id FROM dataset_registry)) AS invalid
    FROM staged_signals)"""

APPEND_SIGNALS = f"""
    WITH kept AS (
        SELECT *, count(*) OVER (PARTITION BY load_id) AS rows_offered FROM {VALIDATED_STAGED}
        QUALIFY row_number() OVER (PARTITION BY load_id, {KEY_COLUMNS} ORDER BY row_no) = 1),
    conflicts AS (
        SELECT row_no FROM kept JOIN marine_signals USING ({KEY_COLUMNS})
        UNION SELECT kept.row_no FROM kept JOIN staged_signals other USING ({KEY_COLUMNS}) WHERE other.load_id < kept.load_id),
    loads AS (
        SELECT load_id, rows_offered, count(*) AS kept_rows,
            CASE WHEN bool_or(invalid) THEN 'invalid' WHEN bool_or(row_no IN (FROM conflicts)) THEN 'conflict'
                ELSE 'appended' END AS status
        FROM kept GROUP BY load_id, rows_offered)
    SELECT load_id, status, rows_offered, if(status = 'appended', kept_rows, 0) AS rows_inserted FROM loads"""

UPSERT_CORRECTIONS = f"""
    WITH winners AS (
        SELECT row_no, {KEY_COLUMNS}, if(isfinite(normalized_value), normalized_value, NULL) AS correct
        FROM {VALIDATED_STAGED} WHERE NOT invalid AND source_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY row_no DESC) = 1)
    SELECT if(row_no IS NOT NULL AND correct IS DISTINCT FROM normalized_value, 'updated', 'unchanged') AS action,
        signal_id AS origin_id, {KEY_COLUMNS}, if(row_no IS NULL, normalized_value, correct) AS normalized_value
    FROM marine_signals LEFT JOIN winners USING ({KEY_COLUMNS})
    UNION ALL
    SELECT 'inserted', row_no, {KEY_COLUMNS}, correct FROM winners ANTI JOIN marine_signals USING ({KEY_COLUMNS})"""
