"""Tests for ingestion output, idempotency and recovery from failures."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_valid_signal_ids, assert_same_rows, run_sql
from tidewell.__main__ import main
from tidewell.feeds import groundwater
from tidewell.feeds.catalog import Feed, Registration
from tidewell.feeds.raw import RawFeeds
from tidewell.functions.point_text import format_wkt_point
from tidewell.plans import ingest, ingest_sql, normalization_sql, standard
from tidewell.sources.inputs import read_signals, read_table
from tidewell.sources.warehouse import Warehouse


def test_ingest_registers_validates_writes_and_reports(spark, awkward_dir, tmp_path):
    feeds = RawFeeds.read(spark, awkward_dir)
    loads = ingest.ingest_feeds(feeds, str(tmp_path))
    warehouse = Warehouse(spark, tmp_path)

    registry = sorted(warehouse.registry.read().collect())
    assert [
        (row.dataset_id, row.schema_version, row.update_frequency, row.trust_level)
        for row in registry
    ] == [
        (1, "1.0", "hourly", "high"),
        (2, "1.0", "10-minutely", "high"),
        (3, "1.0", "seasonal (pre/post monsoon)", "medium"),
    ]
    assert all(row.source and row.ingested_at for row in registry)

    signals = warehouse.signals.read()
    rejected_df = warehouse.quarantine("signals").read()
    assert_valid_signal_ids(signals)
    assert {row.reason for row in rejected_df.collect()} == {
        "source_id_too_long",
        "source_reference_too_long",
    }
    assert signals.count() + rejected_df.count() == feeds.unified().count()
    assert rejected_df.count() == sum(load.refused for load in loads)

    report = {
        row.feed: row.signals_inserted
        for row in warehouse.report.read().dropna().collect()
    }
    assert report == {
        **{load.feed: load.inserted for load in loads},
        "TOTAL": signals.count(),
    }


def test_ingest_skips_existing_keys_or_raises_in_strict_mode(
    spark, small_dir, tmp_path
):
    feeds = RawFeeds.read(spark, small_dir)
    warehouse = Warehouse.copy_of(spark, small_dir, tmp_path)
    before_df = read_signals(spark, small_dir)
    with pytest.raises(ingest.KeyConflictError):
        ingest.ingest_feeds(feeds, warehouse, strict=True)
    assert_same_rows(warehouse.signals.read(), before_df)

    loads = ingest.ingest_feeds(feeds, warehouse)
    inserted_df = assert_valid_signal_ids(warehouse.signals.read(), before_df)
    assert dict(inserted_df.groupBy("dataset_id").count().collect()) == {
        load.dataset_id: load.inserted for load in loads
    }

    reloads = ingest.ingest_feeds(feeds, warehouse)
    assert [(load.inserted, load.skipped) for load in reloads] == [
        (0, load.inserted + load.skipped) for load in loads
    ]
    assert {row.signals_inserted for row in warehouse.report.read().collect()} == {0}


@pytest.mark.parametrize("write", [1, 2, 4, 6, 7])
def test_ingest_resumes_after_write_failure(
    spark, awkward_dir, tmp_path, fail_at_write, write
):
    batches = RawFeeds.read(spark, awkward_dir).normalized()
    fail_at_write(write)
    with pytest.raises(OSError):
        ingest.ingest(batches, Warehouse(spark, tmp_path), run="night")
    warehouse = Warehouse(spark, tmp_path)
    ingest.ingest(batches, warehouse, run="night")

    signals = warehouse.signals.read()
    assert_same_rows(
        signals.drop("signal_id", "created_at"),
        run_sql(awkward_dir, ingest_sql.SIGNALS_OF_FEEDS),
    )
    assert_valid_signal_ids(signals)
    assert warehouse.registry.read().count() == 3
    assert (
        warehouse.report.read().filter("feed = 'TOTAL'").first().signals_inserted
        == signals.count()
    )

    paths_before_rerun = set(tmp_path.rglob("*"))
    ingest.ingest(batches, Warehouse(spark, tmp_path), run="night")
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_rejected_files_are_quarantined_with_reason(spark, sample_dir, tmp_path):
    feed_files, stations = (
        read_table(spark, sample_dir, name) for name in ("feed_files", "stations")
    )
    ingest.ingest_files(spark, feed_files, str(tmp_path), stations)
    expected_sql = f"SELECT file_id, status AS reason FROM ({normalization_sql.FILE_HEADER_CHECK}) WHERE status <> 'ok'"
    quarantined_df = Warehouse(spark, tmp_path).quarantine("files").read()
    assert_same_rows(
        quarantined_df.select("file_id", "reason"), run_sql(sample_dir, expected_sql)
    )


def test_detects_new_season_columns_automatically(spark):
    columns = [
        "row_no",
        "Well_ID",
        "Latitude",
        "Longitude",
        "Post-monsoon_2031 (m.b.g.l)",
        "monsoon_2031",
    ]
    rows = groundwater.normalize(
        spark.createDataFrame([(1, "W7", "19.25", "72", "4.5", "900")], columns)
    ).collect()
    assert [row[:7] for row in rows] == [
        (
            "W7_Postmonsoon_2031mbgl",
            datetime(2031, 11, 1),
            19.25,
            72.0,
            "POINT(72.0 19.25)",
            "groundwater_level",
            4.5,
        )
    ]
    assert groundwater.normalize(
        spark.createDataFrame([(1, "W7", "19.25", "72")], columns[:4])
    ).isEmpty()


def test_ingests_custom_feed(spark, tmp_path):
    gauge_feed = Feed(
        "tide_gauge",
        1,
        "tide_level",
        0.7,
        Registration("Harbour gauges", trust_level="low"),
    )
    df = spark.sql(
        "SELECT localtimestamp() timestamp, 1d latitude, 2d longitude, 0.4d normalized_value"
    )
    signals = gauge_feed.stamp(df.withColumn("geom", format_wkt_point()), lit("G1"))
    warehouse = Warehouse(spark, tmp_path)
    assert ingest.ingest({gauge_feed: signals}, warehouse) == [
        ingest.FeedLoadResult("tide_gauge", 1, 1, 0, 0)
    ]
    with pytest.raises(ValueError, match="feature type"):
        ingest.ingest(
            {gauge_feed: signals, replace(gauge_feed, name="other"): signals}, warehouse
        )


def test_missing_path_or_unknown_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["analyse", str(tmp_path / "nowhere"), str(tmp_path / "output")])
    with pytest.raises(ValueError, match="metbuoy"):
        ingest.ingest_files(
            spark, {"metbuoy": str(tmp_path)}, str(tmp_path / "warehouse")
        )


def test_cli_loads_files_and_publishes_analyses_end_to_end(spark, tmp_path, capsys):
    contents = {
        "drifting-buoy": "year,month,day,time,latitude,longitude,water_temp\n2026,3,15,1400,37.24,126.02,MM\n",
        "met-buoy": "timestamp,tide,water_temp\n2026-03-15 15:00,,23.6\n",
        "groundwater": "Well_ID,Latitude,Longitude,Pre-monsoon_2021\nPuits_é,19.1,72.9,16.3\nPuits_é,19.10,72.9,1\n",
    }
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    source_args = []
    for feed, text in contents.items():
        (tmp_path / f"{feed}.csv").write_bytes(text.encode("latin-1"))
        source_args += [f"--{feed}", str(tmp_path / f"{feed}.csv")]
    main(["load", warehouse_dir, *source_args])
    main(["compact", warehouse_dir])
    main(["analyse", warehouse_dir, output_dir])
    main(["run", "latest_readings", warehouse_dir, str(tmp_path / "latest")])

    assert {"TOTAL: 3 rows", "latest_readings: 2 rows"} <= set(
        capsys.readouterr().out.splitlines()
    )
    stored_df = Warehouse(spark, warehouse_dir).signals.read().orderBy("dataset_id")
    assert [
        (row.source_id, row.geom, row.normalized_value) for row in stored_df.collect()
    ] == [
        ("DRIFTING_2026315_1400", "POINT(126.02 37.24)", None),
        ("NOAA_51001_2026-03-15 15:00:00", "POINT(-162.279 23.445)", 23.6),
        ("Puits_é_Premonsoon_2021", "POINT(72.9 19.1)", 16.3),
    ]
    assert [
        row.distance_km
        for row in standard.read_published_result(
            spark, output_dir, "proximity_search"
        ).collect()
    ] == [4.0]
