"""Test that streams produce correct results after failing mid-batch and restarting from their checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_valid_signal_ids, assert_same_rows, run_sql
from tidewell.feeds.station import default_stations
from tidewell.plans import ingest, ingest_sql
from tidewell.schema import NORMALIZED
from tidewell.sources.inputs import read_signals, read_table
from tidewell.sources.tables import Table
from tidewell.sources.warehouse import Warehouse
from tidewell.streaming import (
    alerts,
    alerts_sql,
    loads,
    loads_sql,
    summaries,
    summaries_sql,
)
from tidewell.streaming.replay import replay, run_available_now


@pytest.fixture
def stations(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stations")


@pytest.fixture
def stumble(spark, awkward_dir, tmp_path, fail_at_write):
    """Stream tables in two micro-batches. Fail the second at write number ``write``, retry it, then replay it."""

    def run_with_failure(table_names, build_writer, write):
        tables = {
            str(tmp_path / name): read_table(spark, awkward_dir, name)
            for name in table_names
        }
        checkpoint = tmp_path / "checkpoint"

        def run_stream(condition=None):
            for path, df in tables.items() if condition else ():
                df.filter(f"{df.columns[0]} {condition}").write.mode("append").parquet(
                    path
                )
            sources = [
                spark.readStream.schema(df.schema).parquet(path)
                for path, df in tables.items()
            ]
            run_available_now(build_writer(*sources), checkpoint)

        run_stream("< 1e9")
        fail_at_write(write)
        with pytest.raises(StreamingQueryException, match="the write died"):
            run_stream(">= 1e9")
        run_stream()
        for commit_file in ("1", ".1.crc"):
            (checkpoint / "commits" / commit_file).unlink()
        run_stream()

    return run_with_failure


def test_file_ingestion_recovers_from_failure(
    spark, awkward_dir, tmp_path, stations, stumble
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    stumble(
        ["feed_files"],
        lambda stream: loads.ingest_files(stream, stations, warehouse),
        write=2,
    )
    signals = warehouse.signals.read()
    assert_same_rows(
        signals.drop("signal_id", "created_at"),
        run_sql(awkward_dir, ingest_sql.SIGNALS_OF_FILES),
    )
    assert_valid_signal_ids(signals)
    assert warehouse.registry.read().count() == 3
    quarantined_ids = [
        row.file_id for row in warehouse.quarantine("files").read().collect()
    ]
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


def test_ingests_new_files_from_watched_folder(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = tmp_path / "inbox" / "met_buoy" / "NOAA_51001"
    inbox.mkdir(parents=True)
    writer = loads.ingest_files(
        loads.watch_folder(spark, tmp_path / "inbox"),
        default_stations(spark),
        warehouse,
    )
    for file_name, csv_rows in (
        ("b.csv", "2026-01-01,1"),
        ("a.csv", "2026-01-01,2\n2026-01-02,3"),
    ):
        (inbox / file_name).write_text(f"timestamp,water_temp\n{csv_rows}")
        run_available_now(writer, tmp_path / "checkpoint")
    assert sorted(
        row.normalized_value for row in warehouse.signals.read().collect()
    ) == [1.0, 3.0]


def test_batch_and_streaming_ingestion_share_quarantine_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = tmp_path / "inbox"
    (inbox / "groundwater").mkdir(parents=True)
    (inbox / "groundwater" / "wells.csv").write_text("Well_ID,Latitude\nW1,19")
    ingest.ingest_files(spark, {"groundwater": inbox / "groundwater"}, warehouse)
    writer = loads.ingest_files(
        loads.watch_folder(spark, inbox), default_stations(spark), warehouse
    )
    run_available_now(writer, tmp_path / "checkpoint")
    assert [
        row.missing_columns for row in warehouse.quarantine("files").read().collect()
    ] == ["Longitude"] * 2


def test_buoy_ingestion_recovers_from_failure(
    spark, awkward_dir, tmp_path, stations, stumble
):
    table = Table(spark, tmp_path / "signals", NORMALIZED, monthly=True)
    stumble(
        ["drifter_feed", "station_feed"],
        lambda *feeds: loads.ingest_buoys(*feeds, stations, table),
        write=1,
    )
    assert_same_rows(table.read(), run_sql(awkward_dir, loads_sql.STREAM_INGEST_BUOYS))


def test_append_signals_recovers_from_failure(spark, awkward_dir, tmp_path, stumble):
    warehouse = Warehouse.copy_of(spark, awkward_dir, tmp_path / "warehouse")
    outcomes = Table(spark, tmp_path / "outcomes", loads.OUTCOMES_SCHEMA)
    stumble(
        ["staged_signals"],
        lambda stream: loads.append_signals(stream, warehouse, outcomes),
        write=3,
    )
    assert_same_rows(
        outcomes.read(), run_sql(awkward_dir, loads_sql.STREAM_APPEND_SIGNALS)
    )
    appended = assert_valid_signal_ids(
        warehouse.signals.read(), read_signals(spark, awkward_dir)
    )
    assert appended.count() == outcomes.read().filter("outcome = 'appended'").count()
    quarantined = warehouse.quarantine("staged_signals").read().dropna(subset="reason")
    assert_same_rows(
        quarantined.select("row_no", "outcome"),
        outcomes.read().filter("outcome != 'appended'"),
    )


def test_density_grid_recovers_from_failure(spark, awkward_dir, tmp_path, stumble):
    grid = summaries.DensityGrid(spark, tmp_path / "grid")
    stumble(["marine_signals"], grid.follow, write=1)
    assert_same_rows(
        grid.table.read(), run_sql(awkward_dir, summaries_sql.STREAM_DENSITY_GRID)
    )


def test_latest_positions_recover_from_failure(spark, awkward_dir, tmp_path, stumble):
    positions = summaries.LatestPositions(spark, tmp_path / "positions")
    stumble(["drifter_feed"], positions.follow, write=1)
    assert_same_rows(
        positions.table.read(),
        run_sql(awkward_dir, summaries_sql.STREAM_LATEST_POSITION),
    )


def test_station_hourly_stats_recover_from_failure(
    spark, awkward_dir, tmp_path, stations, stumble
):
    hourly_stats = summaries.StationHourlyStats(spark, tmp_path / "hours")
    stumble(["station_feed"], lambda feed: hourly_stats.follow(feed, stations), write=2)
    assert_same_rows(
        hourly_stats.table.read(),
        run_sql(awkward_dir, summaries_sql.STREAM_STATION_HOURLY),
    )


def test_station_sessions_recover_from_failure(
    spark, awkward_dir, tmp_path, stations, stumble
):
    sessions = summaries.StationSessions(spark, tmp_path / "sessions")
    stumble(["station_feed"], lambda feed: sessions.follow(feed, stations), write=1)
    assert_same_rows(
        sessions.table.read(),
        run_sql(awkward_dir, summaries_sql.STREAM_STATION_SESSIONS),
    )


def test_late_rows_merge_sessions_and_update_start_time(spark, tmp_path):
    days = ["2026-01-02", "2026-01-04", "2026-01-03", "2026-01-01"]
    rows = [(row_no, "NOAA_51001", day, "MM") for row_no, day in enumerate(days)]
    feed = spark.createDataFrame(
        rows, "row_no long, station_code string, timestamp string, water_temp string"
    )
    sessions = summaries.StationSessions(spark, tmp_path)
    replay(
        [feed],
        "row_no",
        lambda stream: sessions.follow(stream, default_stations(spark)),
        deliveries=4,
    )
    assert len(sessions.table.versions.parts()) == 4
    assert [
        (row[1].day, row[2].day, row[3]) for row in sessions.table.read().collect()
    ] == [(1, 4, 4)]


def test_area_watch_recovers_from_failure(spark, awkward_dir, tmp_path, stumble):
    watch = alerts.AreaWatch(spark, tmp_path / "notices")
    searches = read_table(spark, awkward_dir, "search_requests")
    stumble(["staged_signals"], lambda stream: watch.follow(stream, searches), write=1)
    assert_same_rows(
        watch.table.read(), run_sql(awkward_dir, alerts_sql.STREAM_AREA_WATCH)
    )
