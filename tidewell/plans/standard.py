"""The nine standard analyses of the signal table, and the suite that publishes them all."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, isnan, isnotnull, stddev_samp

from tidewell.functions.times import calendar_date, month_start
from tidewell.functions.values import (
    bounded_mean,
    grid_index,
    is_finite,
    round_decimal,
    whole_kilometres,
)
from tidewell.operators.geodesic import within_radius
from tidewell.operators.projection import filter_period, filter_measured
from tidewell.schema import LONG, POSITION, SIGNALS, TEXT, columns
from tidewell.session import create_local_dataframe, new_scratch_path, run_concurrently
from tidewell.sources.inputs import read_registry, read_signals
from tidewell.sources.tables import Table
from tidewell.sources.warehouse import Warehouse

# Default centres of the two searches, both in Mumbai, as latitude and longitude.
PROXIMITY_CENTRE = (19.0760, 72.8777)
REGION_CENTRE = (19.07, 72.87)


def proximity_search(
    signals: DataFrame,
    centre: tuple[float, float] = PROXIMITY_CENTRE,
    radius_m: float = 1_000_000,
) -> DataFrame:
    """Return measured signals with a non-null ``geom`` within ``radius_m`` of ``centre``, sorted by ``distance_km``."""
    output_cols = [
        "signal_id",
        "source_id",
        "feature_type",
        "normalized_value",
        "timestamp",
        *POSITION,
    ]
    nearby = within_radius(
        filter_measured(signals).filter(isnotnull("geom")).select(*output_cols),
        *centre,
        radius_m,
    )
    matches = nearby.select(
        *output_cols, whole_kilometres("distance_m").alias("distance_km")
    )
    # The sort reads its input twice, first to sample it; a shuffle avoids repeating the scan and distance calculation.
    # Break ties on signal_id so that a station with many signals does not skew a single sort task.
    return matches.hint("rebalance", "signal_id").orderBy("distance_km", "signal_id")


def region_period(
    signals: DataFrame,
    centre: tuple[float, float] = REGION_CENTRE,
    radius_m: float = 50_000,
    start: str | None = "2020-01-01",
    end: str | None = "2022-12-31",
) -> DataFrame:
    """Filter signals with a non-null ``geom`` by radius and period. A date-only ``end`` includes only 00:00 that day."""
    candidates = (
        filter_period(signals, start, end)
        .filter(isnotnull("geom"))
        .select(*SIGNALS.names)
    )
    return within_radius(candidates, *centre, radius_m).drop("distance_m")


def compute_grid_statistics(signals: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Compute the count, mean, minimum and maximum per grid cell and feature type. Supports streaming input."""
    return (
        filter_measured(signals)
        .filter(is_finite("latitude") & is_finite("longitude"))
        .groupBy(
            grid_index("latitude", cell_degrees).alias("lat_grid"),
            grid_index("longitude", cell_degrees).alias("lon_grid"),
            "feature_type",
        )
        .agg(
            count("*").alias("signal_count"),
            avg("normalized_value").alias("avg_value"),
            F.min("normalized_value").alias("min_value"),
            F.max("normalized_value").alias("max_value"),
        )
    )


def density_grid(signals: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Return ``compute_grid_statistics`` rounded to three decimals and sorted by descending signal count."""
    rounded = {
        name: round_decimal(name) for name in ("avg_value", "min_value", "max_value")
    }
    grid = compute_grid_statistics(signals, cell_degrees).withColumns(rounded)
    return grid.orderBy(desc("signal_count"), "lat_grid", "lon_grid", "feature_type")


def monthly_trend(signals: DataFrame) -> DataFrame:
    """Compute the monthly count, mean and sample stddev per feature type, to three decimals. Gaps are not filled."""
    return (
        filter_measured(signals)
        .groupBy("feature_type", month_start().alias("month"))
        .agg(
            count("*").alias("reading_count"),
            round_decimal(avg("normalized_value")).alias("avg_value"),
            round_decimal(stddev_samp("normalized_value")).alias("stddev_value"),
        )
        .orderBy("feature_type", "month")
    )


def registry_overview(signals: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each registered dataset with its signal count and time range. Signals are aggregated before the join."""
    dataset_stats = signals.groupBy("dataset_id").agg(
        count("*").alias("total_signals"),
        F.min("timestamp").alias("earliest_signal"),
        F.max("timestamp").alias("latest_signal"),
    )
    metadata = registry.select(
        "dataset_id", "source", "trust_level", "update_frequency", "ingested_at"
    )
    return (
        metadata.join(dataset_stats, "dataset_id", "left")
        .fillna(0, "total_signals")
        .orderBy("dataset_id")
    )


def feature_distribution(signals: DataFrame) -> DataFrame:
    """Count signals per feature type, including those without a value, most frequent first."""
    return (
        signals.groupBy("feature_type").count().orderBy(desc("count"), "feature_type")
    )


def daily_counts(signals: DataFrame) -> DataFrame:
    """Count signals per calendar date, omitting dates with no signals."""
    return (
        signals.groupBy(calendar_date().alias("date"))
        .agg(count("*").alias("signals"))
        .orderBy("date")
    )


def compute_anomaly_threshold(
    signals: DataFrame, num_stddevs: float = 2.0
) -> DataFrame:
    """Return one row with mean + ``num_stddevs`` * sample stddev of the finite values, or null given fewer than two."""
    threshold = bounded_mean("normalized_value") + num_stddevs * stddev_samp(
        "normalized_value"
    )
    return filter_measured(signals).agg(threshold.alias("threshold"))


def anomalies(signals: DataFrame, num_stddevs: float = 2.0) -> DataFrame:
    """Return signals above ``compute_anomaly_threshold``. All types are pooled; see ``outliers`` for finer baselines."""
    return filter_measured(signals).filter(
        col("normalized_value")
        > compute_anomaly_threshold(signals, num_stddevs).scalar()
    )


def high_confidence(signals: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Return signals with confidence strictly above ``threshold``, explicitly excluding NaN, which Spark ranks highest."""
    return signals.filter(
        (col("confidence_score") > threshold) & ~isnan("confidence_score")
    )


def publish_analyses(warehouse: Warehouse, output_folder: str) -> dict[str, int]:
    """Run all nine analyses on the same warehouse snapshot and return their row counts.

    Each result overwrites the table of the same name under ``output_folder``. Read it with ``read_published_result``.
    """
    spark = warehouse.spark
    signals = warehouse.signals.read()
    registry = warehouse.registry.read()
    results = {
        "proximity_search": proximity_search(signals),
        "density_grid": density_grid(signals),
        "monthly_trend": monthly_trend(signals),
        "registry_overview": registry_overview(signals, registry),
        "region_period": region_period(signals),
        "feature_distribution": feature_distribution(signals),
        "daily_counts": daily_counts(signals),
        "anomalies": anomalies(signals),
        "high_confidence": high_confidence(signals),
    }

    def publish(name: str) -> int:
        return Table(spark, f"{output_folder}/{name}").replace(results[name])

    return dict(zip(results, run_concurrently(spark, publish, results)))


def read_published_result(
    spark: SparkSession, output_folder: str, name: str
) -> DataFrame:
    """Read the latest published result of an analysis."""
    return Table(spark, f"{output_folder}/{name}").read()


def proximity_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measured signals within 1,000 km of Mumbai."""
    return proximity_search(read_signals(spark, data_dir))


def region_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signals within 50 km of Mumbai from 2020 to 2022."""
    return region_period(read_signals(spark, data_dir))


def density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measured signals by one-degree cell and feature type."""
    return density_grid(read_signals(spark, data_dir))


def monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics for each feature type."""
    return monthly_trend(read_signals(spark, data_dir))


def registry_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the signals of each registered dataset."""
    return registry_overview(
        read_signals(spark, data_dir), read_registry(spark, data_dir)
    )


def feature_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals per feature type."""
    return feature_distribution(read_signals(spark, data_dir))


def daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signals per day."""
    return daily_counts(read_signals(spark, data_dir))


def anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signals more than two standard deviations above the mean."""
    return anomalies(read_signals(spark, data_dir))


def high_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signals with a confidence score above 0.85."""
    return high_confidence(read_signals(spark, data_dir))


def analysis_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine analyses to a new folder and return their row counts."""
    warehouse = Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))
    counts = publish_analyses(warehouse, new_scratch_path(spark, "analyses"))
    return create_local_dataframe(
        spark, counts.items(), columns(query_name=TEXT, row_count=LONG)
    )
