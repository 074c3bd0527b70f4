"""Cluster wells by the shape of their level time series, such as falling, recovering or strongly seasonal."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    exists,
    expr,
    greatest,
    isnull,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from tidewell.feeds.groundwater import distinct_wells, season_cells, parse_seasons
from tidewell.functions.text import parse_number
from tidewell.operators.joins import balanced_join, sized
from tidewell.operators.projection import fence
from tidewell.session import run_concurrently
from tidewell.sources.inputs import read_table


def standardize_well_levels(well_feed: DataFrame) -> DataFrame:
    """Compute ``avg_level`` and z-scored levels (``shape``) for each well with a complete, non-constant history."""
    wells = distinct_wells(well_feed, season_cells(parse_seasons(well_feed.columns)))
    parsed = fence(
        wells.select("well_id", transform("cells", parse_number).alias("levels"))
    )
    complete = parsed.filter(
        ~exists("levels", isnull) & (array_min("levels") < array_max("levels"))
    )
    # Scale levels to [-1, 1] first so that extreme readings cannot overflow.
    return (
        complete.withColumn(
            "scale", greatest(array_max("levels"), -array_min("levels"))
        )
        .withColumn("levels", expr("transform(levels, level -> level / scale)"))
        .withColumn("mean", _array_mean(col("levels")))
        .withColumn("levels", expr("transform(levels, level -> level - mean)"))
        .withColumn(
            "deviation",
            sqrt(_array_mean(expr("transform(levels, level -> level * level)"))),
        )
        .transform(fence)
        .selectExpr(
            "well_id",
            "mean * scale AS avg_level",
            "transform(levels, level -> level / deviation) AS shape",
        )
    )


def well_regimes(
    well_feed: DataFrame, num_regimes: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each well a ``regime`` by k-means on ``standardize_well_levels``, with its distance to the centroid.

    The lowest-cost model of ``num_runs`` is used. Regimes are numbered from strongest recovery to steepest decline.
    """
    shapes = sized(standardize_well_levels(well_feed))
    if not shapes.count:
        return shapes.rows.selectExpr(
            "well_id", "avg_level", "0L AS regime", "0D AS centre_distance"
        )
    vectors = shapes.rows.withColumn("features", array_to_vector(col("shape")))

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct shapes than clusters.
        return KMeans(k=num_regimes, seed=seed, maxIter=50, solver="row").fit(vectors)

    model = min(
        run_concurrently(well_feed.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda m: m.summary.trainingCost,
    )
    trends = [
        centroid @ np.arange(len(centroid)) for centroid in model.clusterCenters()
    ]
    regime = lit(np.argsort(np.argsort(trends)).tolist())[col("prediction")].cast(
        "long"
    )
    assigned = model.transform(vectors).withColumn("regime", regime)
    centroids = assigned.groupBy("regime").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with("shape", "centre", lambda x, y: (x - y) * (x - y))
    return balanced_join(assigned, centroids, ["regime"], row_id=["well_id"]).select(
        "well_id",
        "avg_level",
        "regime",
        sqrt(_sum(squared_diffs)).alias("centre_distance"),
    )


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _array_mean(values: Column) -> Column:
    return _sum(values) / size(values)


def well_regimes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a regime to every well with a complete, non-constant history."""
    return well_regimes(read_table(spark, data_dir, "well_feed"))
