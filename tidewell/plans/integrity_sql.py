"""DuckDB SQL equivalents of the ``integrity`` jobs."""

from tidewell.plans.common_sql import KEY_COLUMNS, NORMALIZED_COLUMNS, number

DEDUPE_FIRST = f"""
    SELECT row_no, {NORMALIZED_COLUMNS}, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies FROM staged_signals
    QUALIFY row_no = min(row_no) OVER (PARTITION BY {KEY_COLUMNS})"""

UNIQUE_KEY_CHECK = f"""
    WITH comparable AS (FROM staged_signals WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
    known AS (
        SELECT row_no, min(signal_id) AS stored_signal_id FROM comparable JOIN marine_signals USING ({KEY_COLUMNS})
        GROUP BY row_no),
    repeats AS (
        SELECT later.row_no FROM comparable later JOIN comparable earlier USING ({KEY_COLUMNS})
        WHERE earlier.row_no < later.row_no)
    SELECT row_no,
        CASE WHEN stored_signal_id IS NOT NULL THEN 'stored' WHEN row_no IN (FROM repeats) THEN 'repeat'
            ELSE 'new' END AS status,
        stored_signal_id
    FROM staged_signals LEFT JOIN known USING (row_no)"""

ROW_CONSTRAINTS = """
    SELECT row_no, load_id, rule FROM (
        UNPIVOT (
            SELECT row_no, load_id,
                timestamp IS NULL AS timestamp_missing,
                feature_type IS NULL AS feature_type_missing,
                isfinite(latitude) IS NOT TRUE AS latitude_missing,
                isfinite(longitude) IS NOT TRUE AS longitude_missing,
                isfinite(latitude) AND abs(latitude) > 90 AS latitude_out_of_range,
                isfinite(longitude) AND abs(longitude) > 180 AS longitude_out_of_range,
                length(source_id) > 200 AS source_id_too_long,
                length(source_reference) > 200 AS source_reference_too_long,
                length(feature_type) > 100 AS feature_type_too_long
            FROM staged_signals)
        ON COLUMNS(* EXCLUDE (row_no, load_id)) INTO NAME rule VALUE broken)
    WHERE broken"""

FOREIGN_KEY_CHECK = """
    SELECT * FROM (
        SELECT 'staged_signals' AS table_name, row_no AS row_id, dataset_id FROM staged_signals
        UNION ALL SELECT 'marine_signals', signal_id, dataset_id FROM marine_signals)
    WHERE dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT dataset_id FROM dataset_registry)"""

GEOMETRY_CHECK = rf"""
    WITH pieces AS (
        SELECT *, regexp_extract(geom, '(?i)^ *POINT *\( *([^ ]+) +([^ ]+) *\) *\z', ['x', 'y']) AS piece
        FROM staged_signals WHERE isfinite(latitude) AND isfinite(longitude)),
    numbers AS (SELECT *, {number("piece.x")} AS x, {number("piece.y")} AS y FROM pieces)
    SELECT row_no,
        CASE WHEN geom IS NULL THEN 'missing' WHEN x IS NULL OR y IS NULL THEN 'malformed'
            WHEN x = latitude AND y = longitude THEN 'swapped' ELSE 'mismatch' END AS problem,
        if(y IS NULL, NULL, x) AS geom_longitude, if(x IS NULL, NULL, y) AS geom_latitude
    FROM numbers WHERE (x = longitude AND y = latitude) IS NOT TRUE"""

SOURCE_ID_COLLISIONS = """
    SELECT source_id, count(*) AS signal_count, count(DISTINCT timestamp) AS timestamp_count,
        count(DISTINCT (latitude, longitude)) AS position_count,
        min(timestamp) AS earliest_signal, max(timestamp) AS latest_signal
    FROM marine_signals WHERE source_id IS NOT NULL GROUP BY source_id
    HAVING timestamp_count > 1 OR position_count > 1"""
