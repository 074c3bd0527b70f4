"""DuckDB SQL equivalents of the ``wells`` jobs."""

from tidewell.plans.common_sql import number, null_if_missing, round_half_up
from tidewell.plans.normalization_sql import WELL_FEED_CELLS

_IS_FIRST_WELL_ROW = f"row_no IN (SELECT min(row_no) FROM well_feed WHERE {null_if_missing('well_id')} IS NOT NULL GROUP BY well_id)"

WELL_SEASONS = f"""(
    SELECT well_id, state_name, label, timestamp, {number("cell")} AS level,
        (lower(trim(cell, ' ')) = 'dry') IS TRUE AS dry
    FROM {WELL_FEED_CELLS} WHERE {_IS_FIRST_WELL_ROW})"""

DRY_WELL_RATES = f"""
    SELECT coalesce(state_name, '') AS state_name, label AS season, count(level) AS measured_count,
        count(*) FILTER (dry) AS dry_count, count(*) FILTER (level IS NULL AND NOT dry) AS missing_count,
        dry_count / nullif(dry_count + measured_count, 0) AS dry_share
    FROM {WELL_SEASONS} GROUP BY 1, 2"""

DRY_SPELLS = f"""
    SELECT well_id, arg_min(label, timestamp) AS first_season, arg_max(label, timestamp) AS last_season,
        count(*) AS season_count, max(later_levels) > 0 AS recovered
    FROM (
        SELECT *, count(*) FILTER (NOT dry) OVER (PARTITION BY well_id ORDER BY timestamp) AS spell,
            count(level) OVER (PARTITION BY well_id ORDER BY timestamp DESC) AS later_levels
        FROM {WELL_SEASONS})
    WHERE dry GROUP BY well_id, spell HAVING count(*) >= 2"""

DISTRICT_DEPLETION_RANKING = f"""
    WITH falls AS (
        SELECT lower(trim(state_name, ' ')) AS state_name, lower(trim(district_name, ' ')) AS district_name,
            {number("premonsoon_2022")} - {number("premonsoon_2015")} AS fall
        FROM well_feed WHERE {_IS_FIRST_WELL_ROW})
    SELECT *, rank() OVER (PARTITION BY state_name ORDER BY median_fall DESC) AS fall_rank
    FROM (
        SELECT state_name, district_name, count(*) AS well_count, {round_half_up("median(fall)")} AS median_fall
        FROM falls WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)"""
