"""Tests for the side effects of jobs that modify or copy tables."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparing import assert_valid_signal_ids, assert_same_rows, run_sql
from tidewell.feeds.catalog import Registration
from tidewell.feeds.raw import RawFeeds
from tidewell.functions.values import is_finite
from tidewell.plans import feed_audit, registry, staging, standard, trend_table_sql
from tidewell.plans.trend_table import TrendTable
from tidewell.schema import INPUT_TABLES, SIGNAL_KEY, SIGNALS
from tidewell.session import create_local_dataframe
from tidewell.sources import layout
from tidewell.sources.inputs import read_signals, read_table
from tidewell.sources.tables import Table
from tidewell.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    return Warehouse.copy_of(spark, awkward_dir, tmp_path / "warehouse")


@pytest.fixture
def staged(spark, awkward_dir):
    return read_table(spark, awkward_dir, "staged_signals")


def test_register_validates_datasets_and_assigns_ids(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert registry.register(warehouse, [Registration("A"), Registration("A")]) == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="trust_level_unknown"):
        registry.register(
            warehouse, [Registration("B"), Registration("C", trust_level="High")]
        )
    assert [
        registry.register(warehouse, [Registration("B")], "once") for _ in range(2)
    ] == [[3], [3]]
    with pytest.raises(ValueError, match="used before"):
        registry.register(warehouse, [Registration("C")], "once")
    assert warehouse.registry.read().where("dataset_id = 3").first()[1:5] == (
        "B",
        "1.0",
        "unknown",
        "medium",
    )


def test_detach_datasets_is_idempotent(warehouse):
    assert registry.detach_datasets(warehouse, col("trust_level") == "low") == 2
    first_run_df = warehouse.signals.read()
    assert registry.detach_datasets(warehouse, col("trust_level") == "low") == 0
    assert {row.dataset_id for row in warehouse.registry.read().collect()} == {
        1,
        5,
        2**33,
    }
    assert_same_rows(warehouse.signals.read(), first_run_df)


def test_each_load_is_fully_appended_or_fully_quarantined(warehouse, staged):
    before_df = warehouse.signals.read()
    status_df = staging.append_loads(staged, warehouse)
    inserted_df = assert_valid_signal_ids(warehouse.signals.read(), before_df)
    accepted_df = staged.join(
        status_df.where("status = 'appended'"), "load_id"
    ).dropDuplicates(["load_id", *SIGNAL_KEY])
    assert_same_rows(inserted_df.select(*SIGNAL_KEY), accepted_df.select(*SIGNAL_KEY))
    assert inserted_df.count() == status_df.groupBy().sum("rows_inserted").first()[0]
    assert inserted_df.where(~is_finite("normalized_value")).isEmpty()
    assert_same_rows(
        warehouse.quarantine("loads")
        .read()
        .groupBy("load_id", "status")
        .agg(F.count("*").alias("rows_offered")),
        status_df.where("status != 'appended'").drop("rows_inserted"),
    )


def test_upsert_writes_corrections_and_is_idempotent(warehouse, staged):
    before_df = warehouse.signals.read()
    merged_df = staging.upsert_corrections(staged, warehouse)
    after_df = warehouse.signals.read()
    assert_same_rows(
        after_df.select(*SIGNAL_KEY, "normalized_value"),
        merged_df.drop("action", "origin_id"),
    )
    assert_valid_signal_ids(
        after_df.drop("normalized_value"), before_df.drop("normalized_value")
    )
    assert "source_id_missing" in {
        row.reason for row in warehouse.quarantine("corrections").read().collect()
    }
    assert {
        row.action for row in staging.upsert_corrections(staged, warehouse).collect()
    } == {"unchanged"}
    assert_same_rows(warehouse.signals.read(), after_df)


def test_trend_refresh_is_idempotent_across_reruns_and_failures(
    spark, awkward_dir, staged, tmp_path, fail_at_write
):
    trend = TrendTable(spark, tmp_path)
    stored_df = read_signals(spark, awkward_dir)
    trend.build(stored_df)
    fail_at_write(2)
    with pytest.raises(OSError):
        trend.refresh(staged.where("row_no < 200"), stored_df)
    for _ in range(2):
        trend.refresh(staged, stored_df)
    assert_same_rows(
        trend.read(), run_sql(awkward_dir, trend_table_sql.REFRESH_MONTHLY_TREND)
    )
    rewritten_df = (
        trend.moments.versions.read()
        .where("_version > 1")
        .select("feature_type", "month")
        .distinct()
    )
    assert_same_rows(
        rewritten_df,
        trend.read().where("added_count > 0").select("feature_type", "month"),
    )


def test_trend_refresh_counts_later_batches_that_reuse_row_numbers(spark, tmp_path):
    def build_batch(load_id, source_id):
        row = (
            1,
            load_id,
            source_id,
            datetime(2024, 1, 5),
            1.0,
            2.0,
            None,
            "tide",
            float(load_id),
            *[None] * 4,
        )
        return create_local_dataframe(spark, [row], INPUT_TABLES["staged_signals"])

    trend = TrendTable(spark, tmp_path)
    stored_df = create_local_dataframe(spark, [], SIGNALS)
    trend.build(stored_df)
    for load_id, source_id in [
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (3, None),
        (3, None),
        (7, None),
    ]:
        trend.refresh(build_batch(load_id, source_id), stored_df)
    assert trend.read().first()[2:5] == (4, 4, 3.0)


def test_republishing_overwrites_results(spark, warehouse, tmp_path):
    counts = standard.publish_analyses(warehouse, tmp_path / "results")
    assert standard.publish_analyses(warehouse, tmp_path / "results") == counts
    assert {
        name: standard.read_published_result(spark, tmp_path / "results", name).count()
        for name in counts
    } == counts


def test_rejected_rows_preserve_raw_values(spark, awkward_dir, tmp_path):
    feeds = RawFeeds.read(spark, awkward_dir)
    rejected_df = (
        feed_audit.quarantine_rejected_rows(feeds, tmp_path)
        .where("feed = 'met_buoy'")
        .drop("feed")
    )
    assert_same_rows(
        Table(spark, tmp_path / "met_buoy").read(),
        feeds.station_feed.join(rejected_df, "row_no"),
    )


def test_drops_empty_columns_from_written_feed(spark, awkward_dir, tmp_path):
    feed = read_table(spark, awkward_dir, "station_feed")
    output = Table(spark, tmp_path)
    feed_audit.drop_empty_columns(feed, output)
    assert_same_rows(output.read(), feed.drop("air_temp", "visibility", "tide"))


def test_clustering_enables_data_skipping_and_partition_pruning(
    spark, large_dir, tmp_path
):
    """Row groups hold at least 100 rows, so the large sample is needed to get many row groups per partition."""
    signals = read_signals(spark, large_dir)
    path = tmp_path / "clustered"
    layout.write_clustered(signals, path, row_group_bytes=8192)
    footers = [pq.read_metadata(file) for file in path.rglob("*.parquet")]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]

    def get_scan_fraction(**filters):
        def overlaps_range(row_group, name, low, high):
            stats = row_group.column(SIGNALS.names.index(name)).statistics
            return stats.has_min_max and stats.min <= high and low <= stats.max

        scanned = [
            rg
            for rg in row_groups
            if all(
                overlaps_range(rg, name, *bounds) for name, bounds in filters.items()
            )
        ]
        return sum(rg.num_rows for rg in scanned) / sum(
            rg.num_rows for rg in row_groups
        )

    assert 0 < get_scan_fraction(latitude=(18.5, 19.5), longitude=(72.5, 73.5)) < 0.25
    assert 0 < get_scan_fraction(dataset_id=(30, 30)) < 0.1

    filtered_df = layout.read_clustered(
        spark, path, "groundwater_level", "2020-01-01", "2020-08-01"
    )
    assert_same_rows(
        filtered_df,
        signals.where(
            "feature_type = 'groundwater_level' AND date(timestamp) = '2020-06-01'"
        ),
    )
    assert (
        "year"
        in filtered_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .partitionFilters()
        .toString()
    )


@pytest.mark.parametrize("count, width", [(20_000, 100), (4000, 3000)])
def test_clustering_bounds_sort_bytes_per_task(spark, configure, count, width):
    """The bound holds for both high row counts and wide rows, even when all rows belong to one station."""
    configure({"spark.tidewell.sortBytes": 200_000})
    values = {
        "signal_id": col("id"),
        "timestamp": lit("2020-06-01"),
        "latitude": lit(20),
        "longitude": lit(75),
        "feature_type": lit("tide_gauge_level"),
        "source_reference": lit("x" * width),
    }
    columns = (
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in SIGNALS
    )
    signals = spark.range(count).select(*columns)
    clustered_df = layout.cluster_signals(signals)
    partition_ids = (
        clustered_df.select(spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts().max() * (width + 200) < 2 * 200_000
    assert_same_rows(clustered_df.select(*SIGNALS.names), signals, tolerance=0)
