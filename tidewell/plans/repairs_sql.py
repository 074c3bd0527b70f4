"""DuckDB SQL equivalents of the ``repairs`` plans."""

from tidewell.plans.common_sql import VALID_POSITION, with_geodesic
from tidewell.plans.drifters_sql import LEGS
from tidewell.plans.wells_sql import WELL_SEASONS

POSITION_REPAIRS = f"""
    WITH placed AS (
        SELECT *, floor(latitude / 4) AS north, floor(longitude / 4) AS east, feature_type AS kind FROM marine_signals),
    cells AS (SELECT kind, north, east, count(*) AS signals FROM placed GROUP BY ALL)
    SELECT signal_id, latitude, longitude,
        CASE WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
            WHEN mirror.signals >= 10 * own.signals AND abs(longitude) <= 90 AND abs(latitude) <= 180
                THEN 'swapped'
            WHEN {VALID_POSITION} THEN NULL
            WHEN abs(latitude) <= 90 AND longitude BETWEEN 0 AND 360 THEN 'unwrapped' ELSE 'impossible' END AS problem,
        CASE problem WHEN 'swapped' THEN longitude WHEN 'unwrapped' THEN latitude END AS repaired_latitude,
        CASE problem WHEN 'swapped' THEN latitude WHEN 'unwrapped' THEN longitude - 360 END AS repaired_longitude
    FROM placed
    LEFT JOIN cells own ON own.kind = placed.kind AND own.north = placed.north AND own.east = placed.east
    LEFT JOIN cells mirror ON mirror.kind = placed.kind AND mirror.north = placed.east AND mirror.east = placed.north
    WHERE problem IS NOT NULL"""

UNIDENTIFIED_DUPLICATES = """
    SELECT signal_id, first(signal_id) OVER alike AS original_id,
        timestamp, latitude, longitude, feature_type, normalized_value
    FROM marine_signals
    WINDOW alike AS (
        PARTITION BY timestamp, latitude, longitude, feature_type, normalized_value
        ORDER BY source_id IS NULL, signal_id)
    QUALIFY source_id IS NULL AND signal_id <> original_id"""

DECIMAL_SHIFT_ERRORS = f"""
    WITH levels AS (
        SELECT well_id, label AS season, level, median(level) OVER alike AS usual_level FROM {WELL_SEASONS}
        WHERE level > 0 WINDOW alike AS (PARTITION BY well_id, month(timestamp)) QUALIFY count(*) OVER alike >= 4)
    SELECT *, level / 10 ** places AS repaired_level
    FROM (SELECT *, unnest([-2, -1, 1, 2]::BIGINT[]) AS places FROM levels)
    WHERE abs(repaired_level - usual_level) <= 0.25 * usual_level"""

_RUNS = """(
    SELECT buoy_id, place, latitude, longitude, speed AS speed_in, lead(speed) OVER later AS speed_out,
        lead(place) OVER later - place AS fixes, epoch(lead(timestamp) OVER later - timestamp)
            + lead(duration) OVER later AS away,
        lead(to_latitude) OVER later AS back_latitude, lead(to_longitude) OVER later AS back_longitude
    FROM legs WHERE speed > 3 WINDOW later AS (PARTITION BY buoy_id ORDER BY timestamp) QUALIFY fixes <= 6)"""

TRACK_JUMPS = f"""
    WITH legs AS (SELECT *, row_number() OVER (PARTITION BY buoy_id ORDER BY timestamp) AS place FROM {LEGS})
    SELECT buoy_id, row_no, timestamp, legs.latitude, legs.longitude, speed_in, speed_out
    FROM {with_geodesic(_RUNS, "latitude", "longitude", "back_latitude", "back_longitude")} runs
    JOIN legs USING (buoy_id)
    WHERE legs.place - runs.place BETWEEN 1 AND fixes AND (fixes = 1 OR runs.metres <= 3 * away)"""
