"""DuckDB SQL equivalents of the ``ingest`` jobs. Signal IDs are omitted because their assignment is unspecified."""

from tidewell.plans import normalization_sql as feeds
from tidewell.plans.common_sql import KEY_COLUMNS

_FEEDS = "(VALUES (1::BIGINT, 'drifting_buoy'), (2, 'met_buoy'), (3, 'groundwater')) feeds(dataset_id, feed)"


def _storable_signals(*signal_queries: str) -> str:
    union_sql = " UNION ALL ".join(f"({query})" for query in signal_queries)
    return f"SELECT * FROM ({union_sql}) WHERE length(source_id) <= 200 AND length(source_reference) <= 200"


def _buoy_records(feed: str) -> str:
    return f"""(
        SELECT records.*, [file_id, record_no] AS row_no, NULL AS buoy_id, station_code
        FROM ({feeds.READ_BUOY_FILES}) records JOIN loadable USING (file_id) WHERE feed = '{feed}')"""


_WELL_CELLS = f"""(
    SELECT *, [file_id, record_no, column_no] AS row_no, season_time AS timestamp, season_label AS label,
        raw_value AS cell
    FROM ({feeds.READ_WELL_FILES}) JOIN loadable USING (file_id))"""

_FILE_SIGNALS = _storable_signals(
    feeds.drifter_signals(_buoy_records("drifting_buoy")),
    feeds.station_signals(_buoy_records("met_buoy")),
    feeds.well_signals(_WELL_CELLS),
)

SIGNALS_OF_FEEDS = _storable_signals(
    feeds.NORMALIZE_DRIFTING, feeds.NORMALIZE_STATION, feeds.NORMALIZE_GROUNDWATER
)

SIGNALS_OF_FILES = f"""
    WITH loadable AS (
        SELECT file_id, station_code FROM ({feeds.FILE_HEADER_CHECK}) JOIN feed_files USING (file_id)
        WHERE status = 'ok')
    {_FILE_SIGNALS}"""

_MISSING_POSITION = "latitude IS NULL OR longitude IS NULL"

CSV_LOAD_AUDIT = rf"""
    WITH checked AS ({feeds.FILE_HEADER_CHECK}),
    loadable AS (SELECT file_id, station_code FROM checked JOIN feed_files USING (file_id) WHERE status = 'ok'),
    offered AS (
        SELECT 1 AS kind, row_no, name AS source_id, '' AS source, timestamp, latitude, longitude, normalized_value,
            CASE WHEN timestamp IS NULL THEN 'time' WHEN {_MISSING_POSITION} THEN 'position' END AS lacks
        FROM {feeds.parse_drifters(_buoy_records("drifting_buoy"))}
        UNION ALL
        SELECT 2, row_no, station_code || '_' || timestamp::VARCHAR, source_reference, timestamp, latitude, longitude,
            normalized_value, CASE WHEN timestamp IS NULL THEN 'time' WHEN {_MISSING_POSITION} THEN 'station' END
        FROM {feeds.parse_stations(_buoy_records("met_buoy"))}
        UNION ALL
        SELECT 3, row_no, well_id || '_' || regexp_replace(label, '[^\pL\pN_]', '', 'g'), '', timestamp, latitude,
            longitude, normalized_value, CASE WHEN {_MISSING_POSITION} THEN 'position' WHEN timestamp IS NULL THEN 'time' END
        FROM {feeds.parse_well_cells(_WELL_CELLS)}),
    judged AS (
        SELECT row_no[1] AS file_id, normalized_value, coalesce(lacks, CASE
            WHEN row_number() OVER (PARTITION BY kind, source_id, timestamp, latitude, longitude ORDER BY row_no) > 1
                THEN 'repeat'
            WHEN greatest(length(source_id), length(source)) > 200 THEN 'long' ELSE 'stored' END) AS outcome
        FROM offered)
    SELECT file_id, feed, status, record_count AS rows_read, count(outcome) AS candidates,
        count(*) FILTER (outcome = 'time') AS no_timestamp, count(*) FILTER (outcome = 'station') AS unknown_station,
        count(*) FILTER (outcome = 'position') AS no_position, count(*) FILTER (outcome = 'repeat') AS duplicates,
        count(*) FILTER (outcome = 'long') AS too_long, count(*) FILTER (outcome = 'stored') AS inserted,
        count(*) FILTER (outcome = 'stored' AND normalized_value IS NULL) AS null_values
    FROM checked LEFT JOIN judged USING (file_id) GROUP BY ALL"""

# Shadow the feed_files table with a CTE that concatenates the blocks into a single file.
SIGNALS_OF_BLOCKS = f"""
    WITH feed_files AS (
        SELECT 1::BIGINT AS file_id, 'groundwater' AS feed, NULL::VARCHAR AS station_code,
            unhex(string_agg(hex(content), '' ORDER BY block_no)) AS content
        FROM survey_file_blocks)
    FROM ({SIGNALS_OF_FILES})"""

LOAD_SUMMARY = f"""
    SELECT coalesce(feed, 'TOTAL') AS feed, count(timestamp) AS signals_inserted
    FROM {_FEEDS} LEFT JOIN ({SIGNALS_OF_FEEDS}) USING (dataset_id) GROUP BY ROLLUP (feeds.feed)"""

INGEST_INCREMENTAL = f"""
    SELECT feed, dataset_id + (SELECT coalesce(max(dataset_id), 0) FROM dataset_registry) AS dataset_id,
        offered, skipped, offered - skipped AS inserted
    FROM (
        SELECT feed, dataset_id, count(geom) AS offered, count(known) AS skipped
        FROM {_FEEDS} LEFT JOIN ({SIGNALS_OF_FEEDS}) USING (dataset_id)
        LEFT JOIN (SELECT DISTINCT {KEY_COLUMNS}, true AS known FROM marine_signals) USING ({KEY_COLUMNS})
        GROUP BY ALL)"""

INGEST_RESUME = f"""
    SELECT dataset_id, feed, count(timestamp) AS total_signals, count(normalized_value) AS measured_signals,
        min(timestamp) AS earliest_signal, max(timestamp) AS latest_signal
    FROM {_FEEDS} LEFT JOIN ({SIGNALS_OF_FEEDS}) USING (dataset_id) GROUP BY ALL"""
