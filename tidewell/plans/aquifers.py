"""Groundwater analyses of stored signals. A *site* is a distinct position, and values are depth to water in metres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofmonth,
    greatest,
    least,
    lit,
    regr_slope,
    when,
    year,
)

from tidewell.functions.ellipsoid import short_distance
from tidewell.functions.times import POST_MONSOON_MONTH, PRE_MONSOON_MONTH
from tidewell.operators.chains import with_single_linkage_clusters
from tidewell.operators.grid_nodes import NODE_COLUMNS, with_nodes_in_radius
from tidewell.operators.joins import balanced_join
from tidewell.operators.neighbour_median import with_neighbour_median
from tidewell.operators.projection import filter_located, readings
from tidewell.schema import GROUNDWATER_LEVEL, POSITION
from tidewell.sources.inputs import read_signals

_VALUE_COLUMN = "normalized_value"


def get_seasonal_readings(signals: DataFrame) -> DataFrame:
    """Return well readings dated 1 June or 1 November, with their ``year`` and ``season`` (``pre`` or ``post``)."""
    month = F.month("timestamp")
    season = when(month == PRE_MONSOON_MONTH, "pre").when(
        month == POST_MONSOON_MONTH, "post"
    )
    seasonal = readings(signals, GROUNDWATER_LEVEL).filter(
        (dayofmonth("timestamp") == 1) & season.isNotNull()
    )
    return seasonal.select(
        *POSITION,
        year("timestamp").cast("long").alias("year"),
        season.alias("season"),
        _VALUE_COLUMN,
    )


def monsoon_recharge(signals: DataFrame) -> DataFrame:
    """Compute the water table ``rise`` for each site and year with both pre- and post-monsoon readings."""
    level_aggs = [
        avg(when(col("season") == season, col(_VALUE_COLUMN))).alias(f"{season}_level")
        for season in ("pre", "post")
    ]
    yearly_levels = (
        get_seasonal_readings(signals).groupBy(*POSITION, "year").agg(*level_aggs)
    )
    return yearly_levels.withColumn(
        "rise", col("pre_level") - col("post_level")
    ).filter(col("rise").isNotNull())


def well_trends(signals: DataFrame, min_years: int = 4) -> DataFrame:
    """Fit a least-squares ``slope`` per site and season, in metres per year. Positive means a falling water table."""
    return (
        get_seasonal_readings(signals)
        .groupBy(*POSITION, "season", "year")
        .agg(avg(_VALUE_COLUMN).alias("level"))
        .groupBy(*POSITION, "season")
        .agg(
            count("*").alias("year_count"),
            avg("level").alias("avg_level"),
            regr_slope("level", "year").alias("slope"),
        )
        .filter(col("year_count") >= min_years)
    )


def level_surface(
    signals: DataFrame, nodes_per_degree: int = 8, radius_m: float = 10_000
) -> DataFrame:
    """Interpolate the level per timestamp and grid node by inverse squared distance weighting within ``radius_m``.

    The few nodes in range of each reading are derived arithmetically, so only per-node partial aggregates are shuffled.
    """
    wells = readings(signals, GROUNDWATER_LEVEL).select(
        "timestamp", *POSITION, _VALUE_COLUMN
    )
    distance = greatest(short_distance("point", "node"), lit(1.0))
    weighted_mean = F.sum(col("weight") * col(_VALUE_COLUMN)) / F.sum("weight")
    return (
        with_nodes_in_radius(wells, nodes_per_degree, radius_m)
        .withColumn("weight", 1 / F.pow(distance, 2))
        .groupBy("timestamp", *NODE_COLUMNS)
        .agg(
            count("*").alias("signal_count"),
            least(
                greatest(weighted_mean, F.min(_VALUE_COLUMN)), F.max(_VALUE_COLUMN)
            ).alias("estimate"),
        )
    )


def well_neighbour_check(signals: DataFrame, radius_m: float = 500) -> DataFrame:
    """Compare each site's mean level with the median of other sites within ``radius_m`` to detect faulty wells."""
    sites = (
        readings(signals, GROUNDWATER_LEVEL)
        .groupBy(*POSITION)
        .agg(avg(_VALUE_COLUMN).alias("avg_value"))
    )
    with_median = with_neighbour_median(sites, "avg_value", radius_m)
    return with_median.withColumn(
        "difference", col("avg_value") - col("neighbour_median")
    )


def well_fields(signals: DataFrame, radius_m: float = 500) -> DataFrame:
    """Cluster sites into well fields by single linkage within ``radius_m``. A field's id is its lowest signal id."""
    sites = (
        filter_located(signals, GROUNDWATER_LEVEL)
        .groupBy(*POSITION)
        .agg(F.min("signal_id").alias("first_id"))
    )
    clustered = with_single_linkage_clusters(sites, radius_m, ["first_id"])
    fields = clustered.groupBy("group").agg(
        F.min("first_id").alias("field_id"), count("*").alias("field_sites")
    )
    return balanced_join(clustered, fields, ["group"], row_id=["first_id"]).drop(
        "group", "first_id"
    )


def monsoon_recharge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monsoon water table rise per site and year."""
    return monsoon_recharge(read_signals(spark, data_dir))


def well_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term water level trend for each site."""
    return well_trends(read_signals(spark, data_dir))


def level_surface_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a depth-to-water grid for each measurement date."""
    return level_surface(read_signals(spark, data_dir))


def well_neighbour_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site with its neighbours within 500 metres."""
    return well_neighbour_check(read_signals(spark, data_dir))


def well_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site to a well field."""
    return well_fields(read_signals(spark, data_dir))
