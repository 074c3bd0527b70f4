"""Latitude-longitude grid analytics. Signals are aggregated per cell first, so grid size bounds later steps."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    year,
)

from tidewell.functions.values import bounded_mean, grid_index
from tidewell.operators.components import connected_components
from tidewell.operators.joins import balanced_join
from tidewell.operators.projection import readings
from tidewell.schema import GROUNDWATER_LEVEL, POSITION
from tidewell.session import materialize, materialize_with_metrics
from tidewell.sources.inputs import read_signals

CELL_COLUMNS = ["lat_grid", "lon_grid"]

_VALUE_COLUMN = "normalized_value"


def grid_cell_indexes(cell_degrees: float = 1.0) -> list[Column]:
    """Return the ``lat_grid`` and ``lon_grid`` column expressions for the given cell size."""
    return [
        grid_index(coordinate, cell_degrees).alias(index)
        for coordinate, index in zip(POSITION, CELL_COLUMNS)
    ]


def grid_pyramid(
    signals: DataFrame,
    base_degrees: float = 0.25,
    factors: Sequence[int] = (1, 4, 16, 64),
) -> DataFrame:
    """Build density grids with cells of ``base_degrees`` times each factor, rolled up from the base grid."""
    site_stats_df = (
        readings(signals)
        .groupBy(*POSITION, "feature_type")
        .agg(
            count("*").alias("signal_count"),
            lit(1).alias("site_count"),
            F.sum(_VALUE_COLUMN).alias("total"),
            F.min(_VALUE_COLUMN).alias("min_value"),
            F.max(_VALUE_COLUMN).alias("max_value"),
        )
    )
    rollup_exprs = [
        *(F.sum(name).alias(name) for name in ("signal_count", "site_count", "total")),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    factor = col("factor")
    coarse_indexes = [floor(col(index) / factor).alias(index) for index in CELL_COLUMNS]
    return (
        site_stats_df.groupBy(*grid_cell_indexes(base_degrees), "feature_type")
        .agg(*rollup_exprs)
        .withColumn("factor", explode(lit(list(factors))))
        .groupBy(
            (factor * float(base_degrees)).alias("cell_size"),
            *coarse_indexes,
            "feature_type",
        )
        .agg(*rollup_exprs)
        .withColumn("total", col("total") / col("signal_count"))
        .withColumnRenamed("total", "avg_value")
    )


def grid_yearly_change(signals: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Compute the mean per cell, feature type and year, with year-over-year change if the prior year has readings."""
    prior_year_window = (
        Window.partitionBy(*CELL_COLUMNS, "feature_type")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        readings(signals)
        .groupBy(
            *grid_cell_indexes(cell_degrees),
            "feature_type",
            year("timestamp").cast("long").alias("year"),
        )
        .agg(count("*").alias("reading_count"), avg(_VALUE_COLUMN).alias("avg_value"))
        .withColumn(
            "yearly_change",
            col("avg_value") - F.max("avg_value").over(prior_year_window),
        )
    )


def grid_hotspots(
    signals: DataFrame,
    feature_type: str = GROUNDWATER_LEVEL,
    cell_degrees: float = 0.25,
) -> DataFrame:
    """Compute the Getis-Ord Gi* ``z_score`` of each non-empty cell, comparing its 3x3 neighborhood with all cells."""
    cells_df, global_stats = materialize_with_metrics(
        readings(signals, feature_type)
        .groupBy(*grid_cell_indexes(cell_degrees))
        .agg(bounded_mean(_VALUE_COLUMN).alias("mean")),
        count=count("*"),
        mean=avg("mean"),
        deviation=when(F.min("mean") < F.max("mean"), stddev_pop("mean")),
    )
    neighborhoods_df = (
        _shift_cells(cells_df, list(product((-1, 0, 1), repeat=2)))
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.max(when((col("north") == 0) & (col("east") == 0), col("mean"))).alias(
                "avg_value"
            ),
            count("*").alias("block_cells"),
            F.sum(col("mean") - global_stats["mean"]).alias("excess"),
        )
        .filter(col("avg_value").isNotNull())
    )
    k, n = col("block_cells"), global_stats["count"]
    standard_error = (
        sqrt(try_divide(k * (n - k), lit(n - 1))) * global_stats["deviation"]
    )
    return neighborhoods_df.withColumn(
        "z_score", try_divide("excess", standard_error)
    ).drop("excess")


def dense_regions(
    signals: DataFrame, min_signals: int = 20, cells_per_degree: int = 4
) -> DataFrame:
    """Group adjacent cells with at least ``min_signals`` into connected regions, including across the antimeridian.

    A region's ID is its minimum ``signal_id``.
    """
    num_lon_cells = 360 * cells_per_degree
    node_id = col("lat_grid") * num_lon_cells + pmod("lon_grid", lit(num_lon_cells))
    cells_df = materialize(
        readings(signals)
        .replace(180.0, -180.0, "longitude")
        .groupBy(
            *(
                floor(col(name) * cells_per_degree).alias(index)
                for name, index in zip(POSITION, CELL_COLUMNS)
            )
        )
        .agg(count("*").alias("signal_count"), F.min("signal_id").alias("first_id"))
        .filter(col("signal_count") >= min_signals)
        .withColumn("node", node_id)
    )
    neighbors_df = _shift_cells(cells_df, [(0, 1), (1, -1), (1, 0), (1, 1)]).select(
        col("node").alias("a"), node_id.alias("b")
    )
    edges_df = neighbors_df.join(
        cells_df.select(col("node").alias("b")), "b", "left_semi"
    )
    labelled_df = cells_df.join(connected_components(edges_df), "node", "left")
    members_df = labelled_df.withColumn("component", coalesce("component", "node"))
    regions_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("region_id"),
        count("*").alias("region_cells"),
        F.sum("signal_count").alias("region_signals"),
    )
    return balanced_join(members_df, regions_df, ["component"], row_id=["node"]).drop(
        "component", "node", "first_id"
    )


def map_sample(signals: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Return a weighted, stratified sample of up to ``per_stratum`` readings per feature type and one-degree cell.

    Rows are ranked by a hash of their ID, so the sample does not depend on the table's physical layout. Spark applies
    the limit within each task before the shuffle, so dense cells do not cause partition skew.
    """
    stratum_keys = ["feature_type", *CELL_COLUMNS]
    output_columns = [
        "signal_id",
        "feature_type",
        "timestamp",
        *POSITION,
        _VALUE_COLUMN,
    ]
    readings_df = readings(signals).select(*output_columns, *grid_cell_indexes())
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), "signal_id")
    )
    sampled_df = readings_df.withColumn(
        "draw", row_number().over(sample_window)
    ).filter(col("draw") <= per_stratum)
    weights_df = readings_df.groupBy(*stratum_keys).agg(
        greatest(count("*") / per_stratum, lit(1.0)).alias("sample_weight")
    )
    return sampled_df.join(weights_df, stratum_keys).select(
        *output_columns, "sample_weight"
    )


def _shift_cells(cells_df: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Return one shifted copy of each cell per (``north``, ``east``) offset."""
    offsets_sql = ", ".join(
        f"struct({north} AS north, {east} AS east)" for north, east in offsets
    )
    shifted_indexes = {
        "lat_grid": col("lat_grid") + col("north"),
        "lon_grid": col("lon_grid") + col("east"),
    }
    return cells_df.selectExpr("*", f"inline(array({offsets_sql}))").withColumns(
        shifted_indexes
    )


def grid_pyramid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density grids at resolutions of 0.25, 1, 4 and 16 degrees."""
    return grid_pyramid(read_signals(spark, data_dir))


def grid_yearly_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in mean readings per grid cell."""
    return grid_yearly_change(read_signals(spark, data_dir))


def grid_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells for spatial clustering of deep or shallow groundwater."""
    return grid_hotspots(read_signals(spark, data_dir))


def dense_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions with high signal density."""
    return dense_regions(read_signals(spark, data_dir))


def map_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spatially stratified sample for plotting."""
    return map_sample(read_signals(spark, data_dir))
