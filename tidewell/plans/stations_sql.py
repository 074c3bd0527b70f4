"""DuckDB SQL equivalents of the ``stations`` jobs."""

from tidewell.plans.common_sql import STATION_READINGS, VALID_POSITION, round_half_up

_PARTITION_BY_STATION = "PARTITION BY latitude, longitude"
_DAILY_STATS = f"""(
    SELECT latitude, longitude, timestamp::DATE AS date, count(*) AS reading_count,
        avg(normalized_value) AS avg_value, min(normalized_value) AS min_value, max(normalized_value) AS max_value
    FROM {STATION_READINGS} GROUP BY ALL)"""

STATION_DAILY_ROLLING = f"""
    SELECT today.*, count(*) AS rolling_days, avg(recent.avg_value) AS rolling_avg
    FROM {_DAILY_STATS} today JOIN {_DAILY_STATS} recent USING (latitude, longitude)
    WHERE today.date - recent.date BETWEEN 0 AND 29 GROUP BY ALL"""

REPORTING_GAPS = f"""
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 36e8 AS gap_hours
    FROM (
        SELECT latitude, longitude, lag(timestamp) OVER ({_PARTITION_BY_STATION} ORDER BY timestamp) AS gap_start,
            timestamp AS gap_end
        FROM marine_signals WHERE feature_type = 'meteorological_buoy_reading' AND {VALID_POSITION})
    WHERE gap_hours > 24"""

SENSOR_QUALITY_FLAGS = f"""
    WITH steps AS (
        SELECT *, normalized_value - lag(normalized_value) OVER series AS over_previous,
            normalized_value - lead(normalized_value) OVER series AS over_next,
            row_number() OVER series
                - row_number() OVER ({_PARTITION_BY_STATION}, normalized_value ORDER BY timestamp, signal_id) AS run
        FROM {STATION_READINGS} WINDOW series AS ({_PARTITION_BY_STATION} ORDER BY timestamp, signal_id))
    SELECT signal_id, timestamp, normalized_value,
        CASE WHEN over_previous > 2.25 AND over_next > 2.25 OR over_previous < -2.25 AND over_next < -2.25 THEN 'spike'
            WHEN count(*) OVER ({_PARTITION_BY_STATION}, normalized_value, run) >= 12 THEN 'stuck' END AS flag
    FROM steps QUALIFY flag IS NOT NULL"""

WARM_SPELLS = f"""
    WITH days AS (SELECT latitude, longitude, date, {round_half_up("avg_value", 6)} AS mean FROM {_DAILY_STATS}),
    thresholds AS (
        SELECT latitude, longitude, list(mean ORDER BY mean)[(9 * count(*) + 9) // 10] AS threshold FROM days
        GROUP BY ALL),
    warm AS (
        SELECT *, date - (row_number() OVER ({_PARTITION_BY_STATION} ORDER BY date))::INT AS spell
        FROM days JOIN thresholds USING (latitude, longitude) WHERE mean > threshold)
    SELECT latitude, longitude, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count, threshold,
        max(mean) AS peak_value
    FROM warm GROUP BY latitude, longitude, spell, threshold HAVING count(*) >= 3"""

STATION_SEASONAL_MODEL = f"""
    WITH days AS (
        SELECT *, avg_value AS y, 2 * pi() * (date - DATE '1970-01-01') / 365.25 AS x, sin(x) AS s, cos(x) AS c
        FROM {_DAILY_STATS}),
    fits AS (
        SELECT latitude, longitude, count(*) AS day_count, avg(y) AS mean_y, avg(s) AS mean_s, avg(c) AS mean_c,
            (regr_slope(y, s) - regr_slope(y, c) * regr_slope(c, s)) / (1 - corr(s, c) ** 2) AS sin_weight,
            (regr_slope(y, c) - regr_slope(y, s) * regr_slope(s, c)) / (1 - corr(s, c) ** 2) AS cos_weight
        FROM days GROUP BY ALL HAVING count(DISTINCT month(date)) >= 4)
    SELECT latitude, longitude, day_count, mean_level, sin_weight, cos_weight,
        sqrt(avg((y - mean_level - sin_weight * s - cos_weight * c) ** 2)) AS rmse
    FROM days JOIN (SELECT *, mean_y - sin_weight * mean_s - cos_weight * mean_c AS mean_level FROM fits)
        USING (latitude, longitude)
    GROUP BY ALL"""
