"""DuckDB SQL equivalents of the ``normalization`` jobs."""

from tidewell.plans.common_sql import (
    KEY_COLUMNS,
    NORMALIZED_COLUMNS,
    SEASONS,
    number,
    null_if_missing,
)


def _format_plain_decimal(value: str) -> str:
    fixed_point = f"rtrim(try_cast({value}::VARCHAR AS DECIMAL(38, 30))::VARCHAR, '0')"
    return f"if({value}::VARCHAR LIKE '%e-%', {fixed_point}, {value}::VARCHAR)"


def _select_signals(
    relation: str,
    source_id: str,
    feature_type: str,
    source: str,
    dataset_id: int,
    confidence: float,
) -> str:
    return f"""
        SELECT {NORMALIZED_COLUMNS} FROM (
            SELECT row_no, timestamp, latitude, longitude, normalized_value, {source_id} AS source_id,
                'POINT(' || {_format_plain_decimal("longitude")} || ' ' || {_format_plain_decimal("latitude")} || ')' AS geom,
                '{feature_type}' AS feature_type, {source} AS source_reference,
                {dataset_id}::BIGINT AS dataset_id, {confidence}::DOUBLE AS confidence_score
            FROM {relation} WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY row_no) = 1"""


def parse_drifters(relation: str) -> str:
    """Raw drifting-buoy rows with their time, position and value."""
    datetime_columns = ("year", "month", "day", "time")
    datetime_parts = ", ".join(
        f"try_cast(trunc({number(name)}) AS INT) AS {name[0]}"
        for name in datetime_columns
    )
    return f"""(
        SELECT row_no, buoy_id, {number("latitude")} AS latitude, {number("longitude")} AS longitude,
            {number("water_temp")} AS normalized_value, concat('DRIFTING_', y, m, d, '_', t) AS name,
            CASE WHEN y BETWEEN 1 AND 9999 AND t BETWEEN 0 AND 2359 THEN try_strptime(
                printf('%04d-%02d-%02d %02d:%02d', y, m, d, t // 100, t % 100), '%Y-%m-%d %H:%M') END AS timestamp
        FROM (SELECT *, {datetime_parts} FROM {relation}))"""


def parse_stations(relation: str) -> str:
    """Build a subquery that parses the timestamp and value of raw station rows and joins their position, if known."""
    return rf"""(
        SELECT row_no, station_code, s.latitude, s.longitude, source_reference,
            {number("water_temp")} AS normalized_value,
            CASE WHEN regexp_matches(t, '^0000|/0000') THEN NULL
                WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d') THEN try_strptime(t, '%Y-%m-%d')
                WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
                    THEN try_strptime(replace(t[:16], 'T', ' '), '%Y-%m-%d %H:%M')
                WHEN regexp_full_match(t, '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
                    THEN try_strptime(replace(t[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(t, '\d\d/\d\d/\d{{4}} \d\d:\d\d') THEN try_strptime(t, '%m/%d/%Y %H:%M')
            END AS timestamp
        FROM (SELECT row_no, station_code, water_temp, trim(timestamp, ' ') AS t FROM {relation})
        LEFT JOIN stations s USING (station_code))"""


def drifter_signals(relation: str) -> str:
    """The signals of raw drifting-buoy rows."""
    return _select_signals(
        parse_drifters(relation),
        "name",
        "drifting_buoy_reading",
        "'NOAA Drifting Buoy'",
        1,
        0.8,
    )


def station_signals(relation: str) -> str:
    """Build a query that normalizes raw station rows into signals."""
    source_id = "station_code || '_' || timestamp::VARCHAR"
    return _select_signals(
        parse_stations(relation),
        source_id,
        "meteorological_buoy_reading",
        "source_reference",
        2,
        0.85,
    )


def parse_well_cells(relation: str) -> str:
    """Build a subquery that parses the position and value of raw, unpivoted well rows."""
    return f"""(
        SELECT row_no, timestamp, label, coalesce({null_if_missing("well_id")}, 'nan') AS well_id,
            {number("latitude")} AS latitude, {number("longitude")} AS longitude, {number("cell")} AS normalized_value
        FROM {relation})"""


def well_signals(relation: str) -> str:
    """Build a query that normalizes raw, unpivoted well rows into signals."""
    source_id = r"well_id || '_' || regexp_replace(label, '[^\pL\pN_]', '', 'g')"
    source = "'ATAL JAL Disclosed Ground Water Level India 2015-2022'"
    return _select_signals(
        parse_well_cells(relation), source_id, "groundwater_level", source, 3, 0.9
    )


WELL_FEED_CELLS = f"""(
    SELECT *, make_timestamp(label[-4:]::INT, if(label LIKE 'pre%', 6, 11), 1, 0, 0, 0) AS timestamp
    FROM (SELECT *, unnest({SEASONS}) AS label, unnest([{", ".join(SEASONS)}]) AS cell FROM well_feed))"""

NORMALIZE_DRIFTING = drifter_signals("drifter_feed")
NORMALIZE_STATION = station_signals("station_feed")
NORMALIZE_GROUNDWATER = well_signals(WELL_FEED_CELLS)

# Tokenize each CSV file into fields with their trailing comma or newline, then group the tokens into records.
_RECORDS = r"""(
    WITH bytes AS (SELECT file_id, feed, regexp_replace(hex(content), '^EFBBBF', '') AS digits FROM feed_files),
    texts AS (
        SELECT file_id, CASE WHEN feed = 'groundwater'
            THEN array_to_string(regexp_extract_all(digits, '..').apply(lambda pair: chr(('0x' || pair)::INT)), '')
            ELSE decode(unhex(digits)) END || chr(10) AS body
        FROM bytes),
    tokens AS (
        SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT file_id, regexp_extract_all(body, '("([^"]|"")*")?[^,\n]*[,\n]') AS found FROM texts)),
    cells AS (
        SELECT file_id, place, regexp_replace(token, '(,|\r?\n)\z', '') AS cell,
            count(*) FILTER (ends_with(token, chr(10)))
                OVER (PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens),
    lines AS (
        SELECT file_id, line, list(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell) ORDER BY place) AS fields
        FROM cells GROUP BY file_id, line HAVING count(*) > 1 OR max(cell) <> '')
    SELECT file_id, fields, row_number() OVER file - 1 AS record_no, first(fields) OVER file AS names
    FROM lines WINDOW file AS (PARTITION BY file_id ORDER BY line))"""


def _extract_field(name: str) -> str:
    return f"""{null_if_missing(f"fields[list_position(names, '{name}')]")} AS "{name.lower()}\""""


_BUOY_FIELDS = map(
    _extract_field,
    (
        "year",
        "month",
        "day",
        "time",
        "timestamp",
        "latitude",
        "longitude",
        "water_temp",
    ),
)

READ_BUOY_FILES = f"""
    SELECT file_id, record_no, feed, {", ".join(_BUOY_FIELDS)}
    FROM {_RECORDS} JOIN feed_files USING (file_id)
    WHERE record_no > 0 AND feed IN ('drifting_buoy', 'met_buoy')"""

READ_WELL_FILES = f"""
    SELECT file_id, record_no, column_no, {", ".join(map(_extract_field, ("Well_ID", "Latitude", "Longitude")))}, season_label,
        CASE WHEN regexp_full_match(pieces[-1], '[0-9]{{4}}') AND pieces[-1] <> '0000' THEN make_timestamp(
            try_cast(pieces[-1] AS INT),
            CASE WHEN pieces[1] ILIKE '%pre%' THEN 6 WHEN pieces[1] ILIKE '%post%' THEN 11 END, 1, 0, 0, 0)
        END AS season_time,
        {null_if_missing("fields[column_no]")} AS raw_value
    FROM (
        SELECT *, string_split(trim(split_part(season_label, '(', 1), ' '), '_') AS pieces
        FROM (
            SELECT *, unnest(names) AS season_label, generate_subscripts(names, 1) AS column_no
            FROM {_RECORDS} JOIN feed_files USING (file_id) WHERE record_no > 0 AND feed = 'groundwater'))
    WHERE season_label ILIKE '%monsoon%'"""

FILE_HEADER_CHECK = f"""
    SELECT file_id, feed,
        CASE WHEN required IS NULL THEN 'unknown_feed' WHEN names IS NULL THEN 'empty'
            WHEN missing_columns <> '' THEN 'missing_columns' WHEN records = 0 THEN 'no_rows' ELSE 'ok' END AS status,
        missing_columns, coalesce(records, 0) AS record_count
    FROM (
        SELECT *, coalesce(array_to_string(
            list_filter(required, lambda name: names IS NULL OR NOT list_contains(names, name)), ','), '')
            AS missing_columns
        FROM (
            SELECT file_id, feed, CASE feed
                WHEN 'drifting_buoy' THEN ['year', 'month', 'day', 'time', 'latitude', 'longitude', 'water_temp']
                WHEN 'met_buoy' THEN ['timestamp', 'water_temp']
                WHEN 'groundwater' THEN ['Well_ID', 'Latitude', 'Longitude'] END AS required
            FROM feed_files)
        LEFT JOIN (SELECT file_id, names, max(record_no) AS records FROM {_RECORDS} GROUP BY ALL) USING (file_id))"""
