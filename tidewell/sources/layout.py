"""Partition and cluster signals so queries by type, time, area or dataset scan little data.

The warehouse is optimized for the key lookups of loads and corrections. It is partitioned by feature type and month,
and sorted by time and then by location.

A *clustered* copy is optimized for searches. It is partitioned by feature type and year. Within each partition, rows
are sorted by region, then dataset, then along a Z-order curve, which keeps the min/max statistics of every Parquet row
group and page tight in all of these dimensions.
"""

import math
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    month,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tidewell.operators.projection import filter_period
from tidewell.schema import LONG, SIGNALS, TEXT, columns

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_ROWS = 1024

SORT_SETTING = "spark.tidewell.sortBytes"
DEFAULT_SORT_BYTES = 128 * 1024 * 1024

PARTITION = "type_month"
# Sentinel that cannot collide with the partition id of a real month.
EXCLUDED_PARTITION = 0

_TYPE_BUCKETS = 64
_AXIS_BITS = 16
_REGION_BITS = 5
_PARTITION_SCHEMA = columns(type_bucket=LONG, year=LONG)
# Estimated size of a row during a sort, excluding its string values.
_ROW_BYTES = 192


def compute_partition_id(column_names: Collection[str] = SIGNALS.names) -> Column:
    """Build the warehouse partition id from the digits of the type bucket (if available), year and month."""
    year_month = year("timestamp").cast("long") * 100 + month("timestamp")
    return (
        year_month + _type_bucket(col("feature_type")) * 1_000_000
        if "feature_type" in column_names
        else year_month
    )


def with_partition(df: DataFrame, is_excluded: Column | None = None) -> DataFrame:
    """Add the ``PARTITION`` column, assigning rows that match ``is_excluded`` to ``EXCLUDED_PARTITION``."""
    partition_id = compute_partition_id(df.columns)
    return df.withColumn(
        PARTITION,
        (
            partition_id
            if is_excluded is None
            else when(is_excluded, EXCLUDED_PARTITION).otherwise(partition_id)
        ),
    )


def get_sort_columns(df: DataFrame) -> list[str]:
    """Return the warehouse sort columns that are present in ``df``."""
    return [
        name
        for name in (PARTITION, "feature_type", "timestamp", "latitude", "longitude")
        if name in df.columns
    ]


def cluster_signals(signals_df: DataFrame) -> DataFrame:
    """Cluster signals for data skipping and add the ``type_bucket`` and ``year`` partition columns.

    The sort key ends with timestamp and id, so even a single station's rows can spread across tasks. The input size is
    estimated first, so each task sorts about ``spark.tidewell.sortBytes`` regardless of table size.
    """
    keyed_df = (
        signals_df.withColumns(
            {
                "_east": _quantize_coordinate("longitude", 180),
                "_north": _quantize_coordinate("latitude", 90),
            }
        )
        .select(
            *SIGNALS.names,
            _type_bucket(col("feature_type")).alias("type_bucket"),
            year("timestamp").cast("long").alias("year"),
            _interleave_bits("_east", "_north").alias("_place"),
        )
        .withColumn("_region", shiftright("_place", 2 * (_AXIS_BITS - _REGION_BITS)))
    )
    sort_keys = [
        *_PARTITION_SCHEMA.names,
        "feature_type",
        "_region",
        "dataset_id",
        "_place",
        "timestamp",
        "signal_id",
    ]
    return (
        keyed_df.repartitionByRange(_estimate_sort_partitions(signals_df), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_region", "_place")
    )


def write_clustered(
    signals_df: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Write signals to a new clustered table. Fail if ``path`` already exists."""
    parquet_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": PAGE_ROWS,
    }
    cluster_signals(signals_df).write.options(**parquet_options).partitionBy(
        *_PARTITION_SCHEMA.names
    ).parquet(str(path))


def read_clustered(
    spark: SparkSession,
    path: str,
    feature_type: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read a clustered table. Filters on the result skip row groups; those passed here also prune partitions."""
    df = spark.read.schema(StructType([*SIGNALS, *_PARTITION_SCHEMA])).parquet(
        str(path)
    )
    if feature_type is not None:
        in_bucket = col("type_bucket") == _type_bucket(lit(feature_type))
        df = df.filter(in_bucket & (col("feature_type") == feature_type))
    if start is not None:
        df = df.filter(col("year") >= datetime.fromisoformat(start).year)
    if end is not None:
        df = df.filter(col("year") <= datetime.fromisoformat(end).year)
    return filter_period(df, start, end).select(*SIGNALS.names)


def _estimate_sort_partitions(signals_df: DataFrame) -> int:
    """Estimate the number of sort partitions from the data size, with at least one per core."""
    spark = signals_df.sparkSession
    string_sizes = (
        coalesce(octet_length(field.name), lit(0))
        for field in SIGNALS
        if field.dataType == TEXT
    )
    total_bytes = (
        signals_df.agg(F.sum(sum(string_sizes, lit(_ROW_BYTES).cast("long")))).first()[
            0
        ]
        or 0
    )
    num_partitions = math.ceil(
        total_bytes / int(spark.conf.get(SORT_SETTING, str(DEFAULT_SORT_BYTES)))
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _type_bucket(feature_type: Column) -> Column:
    """Hash the type into a bucket, since partition values cannot be empty and some file systems ignore case."""
    return pmod(xxhash64(feature_type), lit(_TYPE_BUCKETS))


def _quantize_coordinate(column_name: str, limit: int) -> Column:
    """Quantize a coordinate to an integer of ``_AXIS_BITS`` bits, clamping out-of-range values."""
    clamped = greatest(least(col(column_name), lit(limit)), lit(-limit))
    return floor((clamped + limit) * ((2**_AXIS_BITS - 1) / (2 * limit)))


def _interleave_bits(x_column: str, y_column: str) -> Column:
    """Interleave the bits of two integer columns to produce a Z-order (Morton) code."""
    masks = (2**position for position in range(_AXIS_BITS))
    return expr(
        " | ".join(
            f"({x_column} & {mask}) * {2 * mask} | ({y_column} & {mask}) * {mask}"
            for mask in masks
        )
    )
