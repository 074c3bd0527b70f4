"""Data profiling for the signal table: latest readings, value quantiles, site cardinality and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    month,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from tidewell.operators.projection import filter_located, filter_measured, readings
from tidewell.schema import POSITION
from tidewell.session import materialize_with_metrics
from tidewell.sources.inputs import read_signals

PERCENTILES = (5, 25, 50, 75, 95)

# Percentile rank error is at most 1 / _RANK_ACCURACY. A HyperLogLog sketch with 2^14 registers has about 0.8% error.
_RANK_ACCURACY = 2000
_SKETCH_BITS = 14


def latest_readings(signals: DataFrame) -> DataFrame:
    """Return the latest reading per feature type and position by timestamp, then signal ID, regardless of load time."""
    latest = F.max(struct("timestamp", "signal_id", "normalized_value"))
    by_site = readings(signals).groupBy("feature_type", *POSITION)
    return by_site.agg(
        latest.alias("newest"), count("*").alias("reading_count")
    ).select(
        "feature_type",
        *POSITION,
        "newest.signal_id",
        "newest.timestamp",
        "newest.normalized_value",
        "reading_count",
    )


def approx_value_quantiles(
    signals: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate value percentiles per feature type and year, using mergeable sketches to avoid sorting rows."""
    quantiles = percentile_approx(
        "normalized_value",
        [percentile / 100 for percentile in percentiles],
        _RANK_ACCURACY,
    )
    yearly_stats = (
        filter_measured(signals)
        .groupBy("feature_type", year("timestamp").cast("long").alias("year"))
        .agg(count("*").alias("reading_count"), quantiles.alias("approx_value"))
        .withColumn("percentile", lit(list(percentiles)).cast("array<long>"))
    )
    exploded = yearly_stats.select(
        "feature_type",
        "year",
        "reading_count",
        inline(arrays_zip("percentile", "approx_value")),
    )
    return exploded.select(
        "feature_type", "year", "percentile", "reading_count", "approx_value"
    )


def approx_distinct_sites(signals: DataFrame) -> DataFrame:
    """Estimate the number of distinct positions per feature type for each month, each year and ``all`` time.

    HyperLogLog sketches are built once per month, then merged for the yearly and all-time estimates.
    """
    monthly_sketches = (
        filter_located(signals)
        .groupBy(
            "feature_type",
            year("timestamp").alias("year"),
            month("timestamp").alias("month"),
        )
        .agg(
            count("*").alias("signals"),
            hll_sketch_agg(xxhash64(*POSITION), _SKETCH_BITS).alias("sites"),
        )
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("feature_type", "period")
        .agg(
            F.sum("signals").alias("signal_count"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
        )
    )


def heavy_sites(signals: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return positions that account for at least ``min_share`` of all located signals and so skew pooled statistics.

    A fixed-size frequent-items sketch yields at most 2 / ``min_share`` candidates with no false negatives. Only those
    are counted individually, which avoids shuffling the billions of positions that drifting buoys report only once.
    """
    sites = filter_located(signals).select(*POSITION, xxhash64(*POSITION).alias("site"))
    candidate_hashes = sites.freqItems(["site"], min_share / 2).first()[0]
    is_candidate = expr(f"site IN ({', '.join(map(str, candidate_hashes)) or 'null'})")
    candidate_position = when(is_candidate, struct(*POSITION)).alias("suspect")
    counts, metrics = materialize_with_metrics(
        sites.groupBy(candidate_position).count(), total=F.sum("count")
    )
    total = lit(metrics["total"]).cast("long")
    heavy_hitters = counts.filter(
        isnotnull("suspect") & (col("count") / total >= min_share)
    )
    return heavy_hitters.select(
        "suspect.*", col("count").alias("approx_count"), total.alias("total_signals")
    )


def latest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per feature type and position."""
    return latest_readings(read_signals(spark, data_dir))


def approx_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five default percentiles per feature type and year."""
    return approx_value_quantiles(read_signals(spark, data_dir))


def approx_distinct_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct position counts by month, by year and overall."""
    return approx_distinct_sites(read_signals(spark, data_dir))


def heavy_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that account for at least 0.2% of all located signals."""
    return heavy_sites(read_signals(spark, data_dir))
