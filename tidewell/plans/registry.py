"""The dataset registry: adding and deleting registrations, and reports on provenance and trust."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import MISSING, astuple, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    localtimestamp,
    max_by,
    struct,
    when,
)

from tidewell.feeds.catalog import Registration
from tidewell.functions.times import SECONDS_PER_DAY, month_start, seconds_between
from tidewell.functions.values import is_finite
from tidewell.operators.joins import balanced_join, sized
from tidewell.operators.ordered import with_serial_ids
from tidewell.operators.projection import filter_measured
from tidewell.schema import REGISTRATION_REQUESTS
from tidewell.session import create_local_dataframe, materialize, new_scratch_path
from tidewell.sources.inputs import read_registry, read_signals, read_table
from tidewell.sources.layout import compute_partition_id
from tidewell.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REGISTRATION_FIELDS = [field.name for field in fields(Registration)]
_REGISTRATION_DEFAULTS = {
    field.name: field.default
    for field in fields(Registration)
    if field.default is not MISSING
}


def register(
    warehouse: Warehouse, registrations: Sequence[Registration], label: str = ""
) -> list[int]:
    """Atomically register a small batch of datasets and return their new IDs. Existing sources also get a new ID.

    A non-empty ``label`` acts as an idempotency key: repeating the call adds nothing and returns the same IDs.
    """
    if label and warehouse.registry.has(label):
        existing_rows = sorted(
            warehouse.registry.read(label)
            .select("dataset_id", "source")
            .take(len(registrations) + 1)
        )
        if [row.source for row in existing_rows] != [
            registration.source for registration in registrations
        ]:
            raise ValueError(f"{label!r} was used before, to register other sources")
        return [row.dataset_id for row in existing_rows]

    first_id = warehouse.registry.highest_id() + 1
    new_rows = [
        (dataset_id, *astuple(registration))
        for dataset_id, registration in enumerate(registrations, first_id)
    ]
    new_datasets = create_local_dataframe(
        warehouse.spark, new_rows, REGISTRATION_REQUESTS
    ).withColumnRenamed("request_no", "dataset_id")
    warehouse.registry.append(
        new_datasets.withColumn("ingested_at", localtimestamp()), label
    )
    for dataset_id, source, *_ in new_rows:
        log.info("Registered %s as dataset %d", source, dataset_id)
    return [dataset_id for dataset_id, *_ in new_rows]


def get_registered_ids(warehouse: Warehouse, dataset_ids: Collection[int]) -> list[int]:
    """Return the subset of ``dataset_ids`` currently in the registry. Intended for a small number of IDs."""
    registered_ids = (
        warehouse.registry.read()
        .filter(col("dataset_id").isin(*dataset_ids))
        .select("dataset_id")
    )
    return [row.dataset_id for row in registered_ids.take(len(dataset_ids))]


def detach_datasets(warehouse: Warehouse, condition: Column) -> int:
    """Delete registrations matching ``condition``, null out their signals' ``dataset_id`` and return the delete count.

    Only the affected signal partitions are rewritten. They are written before the registry, so a failure between the
    two writes leaves no signal referencing a deleted registration.
    """
    registry = warehouse.registry.read()
    signals = warehouse.signals
    deleted = sized(
        registry.filter(condition).select("dataset_id", lit(True).alias("deleted"))
    )
    if not deleted.count:
        return 0
    dataset_partitions = (
        signals.read()
        .select("dataset_id", compute_partition_id().alias("partition"))
        .distinct()
    )
    if (
        affected_partitions := dataset_partitions.join(deleted.hinted(), "dataset_id")
        .agg(collect_set("partition"))
        .first()[0]
    ):
        flagged = balanced_join(
            signals.read_partitions(affected_partitions),
            deleted,
            ["dataset_id"],
            "left",
            row_id=["signal_id"],
        )
        updated_dataset_id = when(col("deleted").isNull(), col("dataset_id"))
        signals.replace_partitions(
            affected_partitions, flagged.withColumn("dataset_id", updated_dataset_id)
        )
    warehouse.registry.replace(registry.filter(~condition.eqNullSafe(True)))
    return deleted.count


def trust_weighted_trend(signals: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute unweighted and confidence-weighted monthly means per trust level and feature type.

    Signals are pre-aggregated per dataset before joining the registry, so a dominant dataset cannot skew the join.
    """
    score = col("confidence_score")
    weight = when(is_finite(score) & (score > 0), score)
    dataset_stats = (
        filter_measured(signals)
        .groupBy("dataset_id", "feature_type", month_start().alias("month"))
        .agg(
            count("*").alias("readings"),
            F.sum("normalized_value").alias("total"),
            F.sum(weight).alias("weight"),
            F.sum(weight * col("normalized_value")).alias("weighted_total"),
        )
    )
    return (
        dataset_stats.join(
            registry.select("dataset_id", "trust_level"), "dataset_id", "left"
        )
        .groupBy(
            coalesce("trust_level", lit("unregistered")).alias("trust_level"),
            "feature_type",
            "month",
        )
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("total") / F.sum("readings")).alias("avg_value"),
            (F.sum("weighted_total") / F.sum("weight")).alias("weighted_avg"),
        )
    )


def source_freshness(signals: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each source's empty load count, latest signal timestamp and ingestion delay across its registrations."""
    delay_days = seconds_between("timestamp", "created_at") / SECONDS_PER_DAY
    dataset_stats = signals.groupBy("dataset_id").agg(
        count("*").alias("signals"),
        F.max("timestamp").alias("latest"),
        F.sum(delay_days).alias("total_delay"),
        F.max(delay_days).alias("max_delay"),
    )
    return (
        registry.join(dataset_stats, "dataset_id", "left")
        .groupBy("source")
        .agg(
            count("*").alias("registration_count"),
            count_if(col("signals").isNull()).alias("empty_count"),
            max_by("dataset_id", struct("ingested_at", "dataset_id")).alias(
                "latest_dataset_id"
            ),
            coalesce(F.sum("signals"), lit(0)).alias("total_signals"),
            F.max("latest").alias("latest_signal"),
            (F.sum("total_delay") / F.sum("signals")).alias("avg_delay_days"),
            F.max("max_delay").alias("max_delay_days"),
        )
    )


def detach_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete low-trust registrations from a copy of the warehouse and return its signals."""
    warehouse = Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))
    detach_datasets(warehouse, col("trust_level") == "low")
    return warehouse.signals.read()


def trust_weighted_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean readings across trust levels."""
    return trust_weighted_trend(
        read_signals(spark, data_dir), read_registry(spark, data_dir)
    )


def source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report empty loads, latest signal timestamp and ingestion delay per source."""
    return source_freshness(
        read_signals(spark, data_dir), read_registry(spark, data_dir)
    )
