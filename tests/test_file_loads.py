"""Tests that every input file is loaded or quarantined. All files, including malformed ones, are synthetic."""

import bz2
import gzip
import os
from datetime import datetime

import pytest

from tidewell.feeds.catalog import GROUNDWATER, STATION
from tidewell.feeds.station import default_stations
from tidewell.plans import ingest
from tidewell.schema import INPUT_TABLES
from tidewell.session import create_local_dataframe
from tidewell.sources.warehouse import Warehouse
from tidewell.streaming import loads
from tidewell.streaming.replay import run_available_now

TIMESTAMP_FORMATS = ["d.M.yyyy HH:mm"]
REJECTED_FILES = {
    "_late.csv": "hidden_name",
    "empty.csv": "empty",
    "empty.csv.gz": "empty",
    "open.csv": "unclosed_quote",
    "open.csv.gz": "unclosed_quote",
}


def readings(day: int) -> bytes:
    """Build a two-record CSV. The first has a large quoted multiline field whose lines resemble records."""
    note = "2030-01-01,99,\n" * 20_000
    return f'timestamp,water_temp,note\n2026-01-0{day},1.5,"{note}"\n{day}.1.2026 12:00,MM,\n'.encode()


@pytest.fixture
def inbox(tmp_path):
    unclosed_quote_csv = readings(9) + b'2026-02-01,1,"never closed\n2026-02-02,2,\n'
    contents = {
        "NOAA_51001/plain [1].csv": readings(1),
        "NOAA_51001/packed.csv.gz": gzip.compress(readings(2)),
        "NOAA_51001/again.csv.bz2": bz2.compress(readings(1) + b"never,3,\n"),
        "noaa 51001/misfiled.csv": readings(3),
        "NOAA_51001/_late.csv": readings(4),
        "NOAA_51001/empty.csv": b"",
        "NOAA_51001/empty.csv.gz": gzip.compress(b""),
        "NOAA_51001/open.csv": unclosed_quote_csv,
        "NOAA_51001/open.csv.gz": gzip.compress(unclosed_quote_csv),
    }
    for mtime, (name, content) in enumerate(contents.items()):
        path = tmp_path / "inbox" / "met_buoy" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    return tmp_path / "inbox"


def assert_loaded(warehouse, *extra_timestamps):
    timestamps = [datetime(2026, 1, day, hour) for day in (1, 2) for hour in (0, 12)]
    assert sorted(row.timestamp for row in warehouse.signals.read().collect()) == [
        *timestamps,
        *extra_timestamps,
    ]
    rejected = warehouse.quarantine("files").read().collect()
    assert sorted(
        (os.path.basename(row.file_name), row.reason) for row in rejected
    ) == sorted(REJECTED_FILES.items())


def test_directory_load_reports_record_counts_for_every_file(spark, inbox, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    ingest.ingest_files(
        spark,
        {"met_buoy": inbox},
        warehouse,
        default_stations(spark),
        formats=TIMESTAMP_FORMATS,
    )
    assert_loaded(warehouse)
    assert {
        os.path.basename(row.file_name): row[3:]
        for row in warehouse.file_report.read().collect()
    } == {
        "plain [1].csv": ("ok", 2, 2, 0, 0, 0, 0, 0, 2, 1),
        "packed.csv.gz": ("ok", 2, 2, 0, 0, 0, 0, 0, 2, 1),
        "again.csv.bz2": ("ok", 3, 3, 1, 0, 0, 2, 0, 0, 0),
        "misfiled.csv": ("ok", 2, 2, 0, 2, 0, 0, 0, 0, 0),
        **{name: (reason, *[0] * 9) for name, reason in REJECTED_FILES.items()},
    }


def test_streaming_load_matches_batch_and_records_each_file_once(
    spark, inbox, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    writer = loads.ingest_files(
        loads.watch_folder(spark, inbox),
        default_stations(spark),
        warehouse,
        TIMESTAMP_FORMATS,
    )
    run_available_now(writer, tmp_path / "checkpoint")
    (inbox / "met_buoy/NOAA_51001/next.csv").write_text(
        "timestamp,water_temp\n2026-03-01,4"
    )
    run_available_now(writer, tmp_path / "checkpoint")
    assert_loaded(warehouse, datetime(2026, 3, 1))


def test_large_file_ingest_loads_path_and_quarantines_malformed_blocks(
    spark, inbox, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    results = ingest.ingest_large_file(
        spark, str(inbox / "met_buoy/NOAA_51001/plain [1].csv"), STATION, warehouse
    )
    assert [(load.dataset_id, load.inserted) for load in results] == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
    assert warehouse.file_report.read().select(
        "rows_read", "no_timestamp", "inserted"
    ).collect() == [(2, 1, 1)]

    blocks = [
        (1, b"Well_ID,Latitude,Longitude,Pre-monsoon_2015\nW1,1,2,3\n"),
        (2, b'"W2,1,2,3\n'),
    ]
    blocks_df = create_local_dataframe(
        spark, blocks, INPUT_TABLES["survey_file_blocks"]
    )
    ingest.ingest_large_file(spark, blocks_df, GROUNDWATER, warehouse)
    assert warehouse.signals.read().count() == 1
    assert [row.reason for row in warehouse.quarantine("files").read().collect()] == [
        "unclosed_quote"
    ]
