"""DuckDB reference queries for ``aquifers``."""

from tidewell.plans.common_sql import (
    VALID_POSITION,
    WELL_READINGS,
    spherical_distance,
    with_geodesic,
)

_ENDPOINT_COLUMNS = ("latitude", "longitude", "other_latitude", "other_longitude")
_LEVELS = f"""(
    SELECT latitude, longitude, year(timestamp) AS year, if(month(timestamp) = 6, 'pre', 'post') AS season,
        avg(normalized_value) AS level
    FROM {WELL_READINGS} WHERE strftime(timestamp, '%m-%d') IN ('06-01', '11-01') GROUP BY ALL)"""

# Self-join ``sites`` to pair each site with the value (``other``) of every site within 500 metres, including itself.
_CANDIDATE_PAIRS = f"""(
    FROM sites JOIN (SELECT latitude AS other_latitude, longitude AS other_longitude, own AS other FROM sites)
        ON other_latitude BETWEEN latitude - 0.005 AND latitude + 0.005
    WHERE {spherical_distance(*_ENDPOINT_COLUMNS)} < 510)"""
_NEIGHBOURS = (
    f"(FROM {with_geodesic(_CANDIDATE_PAIRS, *_ENDPOINT_COLUMNS)} WHERE metres <= 500)"
)

MONSOON_RECHARGE = f"""
    SELECT latitude, longitude, year, pre.level AS pre_level, post.level AS post_level, pre.level - post.level AS rise
    FROM {_LEVELS} pre JOIN {_LEVELS} post USING (latitude, longitude, year)
    WHERE pre.season = 'pre' AND post.season = 'post'"""

WELL_TRENDS = f"""
    SELECT latitude, longitude, season, count(*) AS year_count, avg(level) AS avg_level,
        regr_slope(level, year) AS slope
    FROM {_LEVELS} GROUP BY ALL HAVING count(*) >= 4"""

LEVEL_SURFACE = f"""
    WITH bands AS (
        SELECT *, (round(latitude * 8) + unnest([-1, 0, 1])) / 8 AS other_latitude
        FROM (SELECT DISTINCT latitude, longitude FROM {WELL_READINGS})),
    boxes AS (
        SELECT *, (round(longitude * 8) + 4320 + unnest(if(abs(latitude) < 75, range(-4, 5), range(2880)))) % 2880 / 8
            - 180 AS other_longitude
        FROM bands WHERE abs(other_latitude) <= 90),
    sieved AS (FROM boxes WHERE {spherical_distance(*_ENDPOINT_COLUMNS)} < 10100)
    SELECT timestamp, other_latitude AS node_latitude, other_longitude AS node_longitude, count(*) AS signal_count,
        sum(normalized_value / greatest(metres, 1) ** 2) / sum(1 / greatest(metres, 1) ** 2) AS estimate
    FROM {WELL_READINGS} JOIN {with_geodesic("sieved", *_ENDPOINT_COLUMNS)} USING (latitude, longitude)
    WHERE metres <= 10000 GROUP BY ALL"""

WELL_NEIGHBOUR_CHECK = f"""
    WITH sites AS MATERIALIZED (
        SELECT latitude, longitude, avg(normalized_value) AS own FROM {WELL_READINGS} GROUP BY ALL),
    around AS (
        SELECT latitude, longitude, count(*) AS found, median(other) AS neighbour_median FROM {_NEIGHBOURS}
        WHERE latitude <> other_latitude OR longitude <> other_longitude GROUP BY ALL)
    SELECT latitude, longitude, own AS avg_value, coalesce(found, 0) AS neighbour_count, neighbour_median,
        own - neighbour_median AS difference
    FROM sites LEFT JOIN around USING (latitude, longitude)"""

WELL_FIELDS = f"""
    WITH RECURSIVE sites AS MATERIALIZED (
        SELECT latitude, longitude, min(signal_id) AS own FROM marine_signals
        WHERE feature_type = 'groundwater_level' AND {VALID_POSITION} GROUP BY ALL),
    links AS MATERIALIZED (SELECT own, other FROM {_NEIGHBOURS}),
    reached AS (SELECT own, own AS origin FROM sites UNION SELECT other, origin FROM reached JOIN links USING (own))
    SELECT latitude, longitude, field_id, count(*) OVER (PARTITION BY field_id) AS field_sites
    FROM sites JOIN (SELECT own, min(origin) AS field_id FROM reached GROUP BY own) USING (own)"""
