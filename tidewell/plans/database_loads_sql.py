"""DuckDB reference queries for ``database_loads``, assuming the database ignores trailing spaces as Derby does."""

DATABASE_EXPORT = "SELECT * FROM marine_signals"

DATABASE_KEYED_LOAD = """
    WITH registrations AS (
        SELECT 'dataset_registry' AS table_name, dataset_id AS row_id,
            if(length(source) > 200 OR length(schema_version) > 20 OR length(update_frequency) > 50
                OR trust_level NOT IN ('high', 'medium', 'low'), 'invalid', 'inserted') AS outcome
        FROM dataset_registry),
    checked AS (
        SELECT *, CASE
            WHEN timestamp IS NULL OR feature_type IS NULL OR (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE
                OR length(source_id) > 200 OR length(source_reference) > 200 OR length(feature_type) > 100
                THEN 'invalid'
            WHEN dataset_id IS NOT NULL
                AND dataset_id NOT IN (SELECT row_id FROM registrations WHERE outcome = 'inserted') THEN 'unregistered'
            END AS refusal
        FROM (
            SELECT 'marine_signals' AS table_name, signal_id AS row_id, * FROM marine_signals
            UNION ALL BY NAME SELECT 'staged_signals' AS table_name, row_no AS row_id, * FROM staged_signals))
    FROM registrations UNION ALL
    SELECT table_name, row_id,
        coalesce(refusal, if(source_id IS NOT NULL AND row_number() OVER rivals > 1, 'duplicate', 'inserted'))
    FROM checked WINDOW rivals AS (
        PARTITION BY refusal, rtrim(source_id, ' '), timestamp, latitude, longitude, rtrim(feature_type, ' ')
        ORDER BY table_name, row_id)"""
