"""DuckDB SQL equivalents of the ``grids`` jobs."""

from tidewell.plans.common_sql import CELL, READINGS, WELL_READINGS

GRID_PYRAMID = f"""
    SELECT cell_size, floor(latitude / cell_size)::BIGINT AS lat_grid, floor(longitude / cell_size)::BIGINT AS lon_grid,
        feature_type, count(*) AS signal_count, count(DISTINCT (latitude, longitude)) AS site_count,
        avg(normalized_value) AS avg_value, min(normalized_value) AS min_value, max(normalized_value) AS max_value
    FROM (SELECT *, unnest([0.25, 1, 4, 16]::DOUBLE[]) AS cell_size FROM {READINGS}) GROUP BY ALL"""

GRID_YEARLY_CHANGE = f"""
    WITH years AS (
        SELECT {CELL}, feature_type, year(timestamp) AS year, count(*) AS reading_count,
            avg(normalized_value) AS avg_value
        FROM {READINGS} GROUP BY ALL)
    SELECT years.*, years.avg_value - earlier.avg_value AS yearly_change
    FROM years
    LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) earlier USING (lat_grid, lon_grid, feature_type, year)"""

GRID_HOTSPOTS = f"""
    WITH cells AS MATERIALIZED (
        SELECT *, count(*) OVER () AS n, avg(avg_value) OVER () AS m, stddev_pop(avg_value) OVER () AS s
        FROM (
            SELECT floor(latitude * 4)::BIGINT AS lat_grid, floor(longitude * 4)::BIGINT AS lon_grid,
                avg(normalized_value) AS avg_value
            FROM {WELL_READINGS} GROUP BY ALL)),
    blocks AS (
        SELECT cells.*, count(*) AS k, sum(other.avg_value) AS total
        FROM cells JOIN cells other
            ON abs(cells.lat_grid - other.lat_grid) <= 1 AND abs(cells.lon_grid - other.lon_grid) <= 1
        GROUP BY ALL)
    SELECT lat_grid, lon_grid, avg_value, k AS block_cells,
        CASE WHEN k < n AND s > 1e-12 THEN (total - k * m) / s / sqrt(k * (n - k) / (n - 1)) END AS z_score
    FROM blocks"""

DENSE_REGIONS = f"""
    WITH RECURSIVE cells AS (
        SELECT floor(latitude * 4)::BIGINT AS lat_grid,
            floor(if(longitude = 180, -180, longitude) * 4)::BIGINT AS lon_grid,
            count(*) AS signal_count, min(signal_id) AS id
        FROM {READINGS} GROUP BY ALL HAVING count(*) >= 20),
    touching AS (
        SELECT a.id, b.id AS other FROM cells a JOIN cells b
            ON abs(a.lat_grid - b.lat_grid) <= 1 AND abs(a.lon_grid - b.lon_grid) IN (0, 1, 1439)),
    reached AS (
        SELECT id, id AS origin FROM cells UNION SELECT other, origin FROM reached JOIN touching USING (id))
    SELECT lat_grid, lon_grid, signal_count, region_id, count(*) OVER region AS region_cells,
        (sum(signal_count) OVER region)::BIGINT AS region_signals
    FROM cells JOIN (SELECT id, min(origin) AS region_id FROM reached GROUP BY id) USING (id)
    WINDOW region AS (PARTITION BY region_id)"""
