"""Warehouse exports for downstream consumers: tables clustered for data skipping, and GeoJSON for mapping tools."""

import logging
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tidewell.functions.values import finite_or_null, is_valid_position
from tidewell.operators.joins import balanced_join
from tidewell.operators.projection import filter_located
from tidewell.schema import POSITION, SIGNALS
from tidewell.session import new_scratch_path
from tidewell.sources import layout
from tidewell.sources.folders import Folder, literal_pattern
from tidewell.sources.inputs import read_registry, read_signals
from tidewell.sources.tables import Table

log = logging.getLogger(__name__)

FEATURES_PER_FILE = 20_000

_PROVENANCE_COLUMNS = ["source", "trust_level"]
_PROPERTY_TYPES = {
    **{
        field.name: field.dataType.simpleString()
        for field in SIGNALS
        if field.name not in ("signal_id", "geom", *POSITION)
    },
    **dict.fromkeys(_PROVENANCE_COLUMNS, "string"),
}
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": False,
}


def export_geojson(
    signals: DataFrame,
    registry: DataFrame,
    export_dir: str,
    features_per_file: int = FEATURES_PER_FILE,
) -> dict[str, int]:
    """Export signals and their provenance as GeoJSON point features, and return the written and rejected row counts.

    Each file is a standalone FeatureCollection of about ``features_per_file`` features. Files are written to a new
    versioned subdirectory of ``export_dir``, which supersedes earlier exports once complete; see
    ``get_current_export_path``. Signals without a valid position are quarantined in ``<export_dir>/set_aside``.
    """
    spark = signals.sparkSession
    is_valid = is_valid_position().eqNullSafe(True)
    rejected = signals.filter(~is_valid).withColumn("reason", lit("invalid_position"))
    rejected_count = Table(spark, f"{export_dir}/set_aside").replace(rejected)
    counts = {"written": signals.filter(is_valid).count(), "set_aside": rejected_count}

    provenance = registry.select("dataset_id", *_PROVENANCE_COLUMNS)
    enriched = balanced_join(
        filter_located(signals),
        provenance,
        ["dataset_id"],
        "left",
        row_id=["signal_id"],
    )
    feature = struct(
        lit("Feature").alias("type"),
        col("signal_id").alias("id"),
        struct(
            lit("Point").alias("type"),
            array("longitude", "latitude").alias("coordinates"),
        ).alias("geometry"),
        struct(*_PROPERTY_TYPES).alias("properties"),
    )
    num_files = max(math.ceil(counts["written"] / features_per_file), 1)
    partitioned = enriched.withColumn(
        "sheet", pmod(xxhash64("signal_id"), lit(num_files))
    ).repartition(num_files, "sheet")
    finite_columns = {
        name: finite_or_null(name)
        for name, dtype in _PROPERTY_TYPES.items()
        if dtype == "double"
    }
    collection_fields = lit("FeatureCollection").alias("type"), collect_list(
        feature
    ).alias("features")
    feature_collections = (
        partitioned.withColumns(finite_columns).groupBy("sheet").agg(*collection_fields)
    )
    output_path = f"{export_dir}/export-{max(_list_export_numbers(Folder(spark, export_dir)), default=0) + 1}"
    feature_collections.write.options(**_JSON_OPTIONS).partitionBy("sheet").json(
        output_path
    )
    log.info("%s: %s", output_path, counts)
    return counts


def get_current_export_path(spark: SparkSession, export_dir: str) -> str:
    """Return the path of the latest complete export."""
    export_folder = Folder(spark, export_dir)
    for version in sorted(_list_export_numbers(export_folder), reverse=True):
        if export_folder.has(f"export-{version}/_SUCCESS"):
            return f"{export_folder.path}/export-{version}"
    raise FileNotFoundError(f"{export_dir} holds no export")


def read_geojson(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export's features as signals with provenance columns."""
    property_fields = ", ".join(
        f"`{name}`: {dtype}" for name, dtype in _PROPERTY_TYPES.items()
    )
    feature_schema = f"struct<id: long, geometry: struct<coordinates: array<double>>, properties: struct<{property_fields}>>"
    reader = spark.read.schema(f"features array<{feature_schema}>").options(
        **_JSON_OPTIONS, mode="FAILFAST"
    )
    features = reader.json(
        literal_pattern(get_current_export_path(spark, export_dir))
    ).select(inline("features"))
    position_exprs = (
        "geometry.coordinates[1] AS latitude",
        "geometry.coordinates[0] AS longitude",
    )
    flattened = features.selectExpr("id AS signal_id", *position_exprs, "properties.*")
    return flattened.select(
        *(name for name in SIGNALS.names if name != "geom"), *_PROVENANCE_COLUMNS
    )


def _list_export_numbers(export_folder: Folder) -> list[int]:
    return [
        int(match[1])
        for name in export_folder.names()
        if (match := re.fullmatch(r"export-(\d+)", name))
    ]


def clustered_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the signals to a new table clustered for data skipping, then read it back."""
    path = new_scratch_path(spark, "clustered-signals")
    layout.write_clustered(read_signals(spark, data_dir), path)
    return layout.read_clustered(spark, path)


def geojson_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored signals as GeoJSON to a new directory, then read the features back."""
    export_dir = new_scratch_path(spark, "geojson")
    export_geojson(
        read_signals(spark, data_dir), read_registry(spark, data_dir), export_dir
    )
    return read_geojson(spark, export_dir)
