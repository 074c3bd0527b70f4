"""DuckDB SQL equivalents of the ``feed_audit`` jobs."""

from tidewell.plans.common_sql import (
    VALID_POSITION,
    number,
    null_if_missing,
    with_geodesic,
)
from tidewell.plans.normalization_sql import (
    WELL_FEED_CELLS,
    parse_well_cells,
    parse_drifters,
    parse_stations,
)

_WELL_CANDIDATES = f"""(
    FROM {WELL_FEED_CELLS}
    UNION ALL BY NAME SELECT *, unnest(['monsoon_2019', 'premonsoon_method']) AS label FROM well_feed)"""

# Every candidate signal with its load outcome and, if it is valid, the first row number with the same key.
_CANDIDATES = f"""(
    SELECT *, CASE WHEN feed = 'groundwater' AND unplaced THEN 'no_position' WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN unplaced THEN 'no_position' WHEN row_no > first_row_no THEN 'duplicate' ELSE 'signal' END AS fate
    FROM (
        SELECT *, latitude IS NULL OR longitude IS NULL AS unplaced,
            min(row_no) OVER (PARTITION BY feed, station_code, well_id, timestamp, latitude, longitude) AS first_row_no
        FROM (
            SELECT 'drifting_buoy' AS feed, * FROM {parse_drifters("drifter_feed")}
            UNION ALL BY NAME SELECT 'met_buoy' AS feed, * FROM {parse_stations("station_feed")}
            UNION ALL BY NAME SELECT 'groundwater' AS feed, * FROM {parse_well_cells(_WELL_CANDIDATES)})))"""

LOAD_AUDIT = f"""
    SELECT feed, count(DISTINCT row_no) AS rows_read, count(row_no) AS candidates,
        count(*) FILTER (fate = 'no_timestamp') AS no_timestamp, count(*) FILTER (fate = 'no_position') AS no_position,
        count(*) FILTER (fate = 'duplicate') AS duplicates, count(*) FILTER (fate = 'signal') AS signals,
        count(*) FILTER (fate = 'signal' AND normalized_value IS NULL) AS null_values
    FROM (VALUES ('drifting_buoy'), ('met_buoy'), ('groundwater')) feeds(feed) LEFT JOIN {_CANDIDATES} USING (feed)
    GROUP BY feed"""

REJECTED_FEED_ROWS = f"""
    SELECT DISTINCT feed, row_no, fate AS reason, if(fate = 'duplicate', first_row_no, NULL) AS kept_row_no
    FROM {_CANDIDATES} WHERE fate <> 'signal' AND NOT (feed = 'groundwater' AND timestamp IS NULL)"""

VALUE_MARKER_CENSUS = f"""
    SELECT feed,
        translate(trim(coalesce(cell, ''), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS marker,
        count(*) AS cell_count, min(row_no) AS first_row_no
    FROM (
        SELECT 'drifting_buoy' AS feed, row_no, water_temp AS cell FROM drifter_feed
        UNION ALL SELECT 'met_buoy', row_no, water_temp FROM station_feed
        UNION ALL SELECT 'groundwater', row_no, cell FROM {WELL_FEED_CELLS})
    WHERE {number("cell")} IS NULL GROUP BY ALL"""

WELL_POSITION_CONFLICTS = f"""
    WITH listings AS (
        SELECT *, first(latitude) OVER well AS first_latitude, first(longitude) OVER well AS first_longitude
        FROM (
            SELECT row_no, {null_if_missing("well_id")} AS well_id,
                {number("latitude")} AS latitude, {number("longitude")} AS longitude
            FROM well_feed)
        WHERE well_id IS NOT NULL AND {VALID_POSITION} WINDOW well AS (PARTITION BY well_id ORDER BY row_no))
    SELECT well_id, count(*) AS row_count, count(DISTINCT (latitude, longitude)) AS position_count,
        min(row_no) AS first_row_no, max(metres) AS max_offset_m
    FROM {with_geodesic("listings", "first_latitude", "first_longitude", "latitude", "longitude")}
    GROUP BY well_id HAVING position_count > 1"""

DROP_EMPTY_COLUMNS = f"""
    SELECT column_name, count({null_if_missing("cell")}) AS present_count, present_count > 0 AS kept
    FROM (
        UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '')
            FROM (FROM station_feed UNION ALL BY NAME SELECT NULL AS row_no))
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY column_name"""
