"""What small reads and changes cost in a loaded warehouse, and what compaction and exports make of it."""

import json
import shutil
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, input_file_name, when

from tests.comparing import assert_valid_signal_ids, assert_same_rows
from tidewell.feeds.catalog import Registration
from tidewell.feeds.raw import RawFeeds
from tidewell.operators.keys import sieved, materialize_batch
from tidewell.plans import ingest, publishing, registry, staging
from tidewell.plans.compaction import compact, with_file_positions
from tidewell.schema import GROUNDWATER_LEVEL, INPUT_TABLES, STATION_READING
from tidewell.session import create_local_dataframe
from tidewell.sources.folders import Folder
from tidewell.sources.inputs import read_registry, read_signals
from tidewell.sources.tables import Table
from tidewell.sources.warehouse import Warehouse
from tidewell.streaming import loads
from tidewell.streaming.replay import run_available_now

STAGED_SCHEMA = INPUT_TABLES["staged_signals"]


@pytest.fixture(scope="module")
def loaded(spark, small_dir, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("loaded")
    ingest.ingest_feeds(RawFeeds.read(spark, small_dir), str(path), run="first")
    return path


@pytest.fixture
def warehouse(spark, loaded, tmp_path) -> Warehouse:
    return Warehouse(spark, shutil.copytree(loaded, tmp_path / "warehouse"))


def find_matching_files(warehouse, condition="true"):
    return set(
        warehouse.signals.read()
        .where(condition)
        .select(input_file_name())
        .toArrow()[0]
        .to_pylist()
    )


def same_month_predicate(signal):
    return f"feature_type = '{signal.feature_type}' AND string(timestamp) LIKE '{signal.timestamp:%Y-%m}%'"


def make_staged_signal(spark, signal, **changes):
    row = {
        "row_no": 1,
        "load_id": 1,
        "received_at": signal.created_at,
        **signal.asDict(),
        **changes,
    }
    return create_local_dataframe(
        spark, [[row[name] for name in STAGED_SCHEMA.names]], STAGED_SCHEMA
    )


def test_a_batch_of_one_day_reads_only_its_own_partition(spark, warehouse):
    signal = (
        warehouse.signals.read().where(col("feature_type") == STATION_READING).first()
    )
    read = set(
        sieved(
            warehouse.signals, materialize_batch(make_staged_signal(spark, signal))
        ).inputFiles()
    )
    assert (
        read == find_matching_files(warehouse, same_month_predicate(signal))
        and len(read) < len(find_matching_files(warehouse)) / 20
    )


def test_one_correction_leaves_the_files_of_other_partitions_in_use(spark, warehouse):
    signal = (
        warehouse.signals.read().where(col("feature_type") == GROUNDWATER_LEVEL).first()
    )
    before = find_matching_files(warehouse)
    others = find_matching_files(warehouse, f"NOT ({same_month_predicate(signal)})")
    value = when(col("signal_id") == signal.signal_id, -7.5).otherwise(
        col("normalized_value")
    )
    expected = warehouse.signals.read().withColumn("normalized_value", value)
    staging.upsert_corrections(
        make_staged_signal(spark, signal, normalized_value=-7.5), warehouse
    )
    assert find_matching_files(warehouse) & before == others != before
    assert_same_rows(Warehouse(spark, warehouse.path).signals.read(), expected)


def test_detaching_rewrites_only_the_partitions_of_the_dataset(warehouse):
    before = find_matching_files(warehouse)
    others = find_matching_files(warehouse, "dataset_id != 1")
    registry.register(warehouse, [Registration("never loaded")])
    assert registry.detach_datasets(warehouse, col("source") == "never loaded") == 1
    assert find_matching_files(warehouse) == before
    registry.detach_datasets(warehouse, col("dataset_id") == 1)
    assert find_matching_files(warehouse) & before == others


def test_a_micro_batch_costs_the_same_after_five_thousand_parts(
    spark, warehouse, tmp_path, monkeypatch
):
    signal = warehouse.signals.read().first()
    inbox = str(tmp_path / "inbox")
    calls = Counter()
    for owner, name in (
        (Folder, "has"),
        (Folder, "names"),
        (Folder, "read_text"),
        (Table, "_paths"),
    ):
        original = getattr(owner, name)
        monkeypatch.setattr(
            owner,
            name,
            lambda *given, call=original: calls.update([call.__name__]) or call(*given),
        )
    make_staged_signal(spark, signal).write.parquet(inbox)
    outcomes = Table(spark, tmp_path / "outcomes", loads.OUTCOMES_SCHEMA)
    writer = loads.append_signals(
        spark.readStream.schema(STAGED_SCHEMA).parquet(inbox), warehouse, outcomes
    )

    def cost_of_batch(years_later):
        later = signal.timestamp + timedelta(days=366 * years_later)
        make_staged_signal(spark, signal, timestamp=later).write.mode("append").parquet(
            inbox
        )
        calls.clear()
        run_available_now(writer, tmp_path / "checkpoint")
        return dict(calls)

    early = [cost_of_batch(years) for years in (20, 21)][-1]
    # Made up for the test: the entries that a long-running stream would have left.
    commits = Path(warehouse.signals.folder.path, "_commits")
    entry = json.loads(max(commits.glob("0*.json")).read_text())
    for _ in range(5000):
        entry["part"]["number"] += 1
        (commits / f"{entry['part']['number']:09d}.json").write_text(json.dumps(entry))
    assert [cost_of_batch(years) for years in (22, 23)][-1] == early
    assert len(warehouse.signals.parts()) > 5000 and "names" not in early


def test_compaction_sorts_survives_a_stop_and_keeps_the_labels(
    spark, small_dir, warehouse, fail_at_write
):
    signal = warehouse.signals.read().first()
    warehouse.append_signals(
        make_staged_signal(spark, signal, source_id="late"), "live@0"
    )
    before, earlier, own = warehouse.signals.read().toArrow(), *(
        warehouse.signals.parts()[end] for end in (0, -1)
    )
    fail_at_write(1)
    with pytest.raises(OSError):
        compact(warehouse)
    assert_same_rows(warehouse.signals.read(), before)

    report = compact(warehouse, rows_per_task=300)
    assert_same_rows(
        Warehouse(spark, warehouse.path).signals.read(), before, tolerance=0
    )
    placed = (
        with_file_positions(warehouse.signals.read())
        .toPandas()
        .sort_values(["data_file", "file_row"])
    )
    by_file = placed.groupby(["feature_type", "data_file"]).timestamp
    assert by_file.is_monotonic_increasing.all()
    for _, spans in (
        by_file.agg(["min", "max"]).sort_values(["min", "max"]).groupby("feature_type")
    ):
        assert (spans["max"].to_numpy()[:-1] <= spans["min"].to_numpy()[1:]).all()
    assert (
        report.rows_before == report.rows_after == len(before)
        and report.files_after == placed.data_file.nunique()
    )
    assert [
        Path(warehouse.signals.folder.path, part.location).exists()
        for part in (earlier, own)
    ] == [True, False]
    assert len(report.to_expire) == 3

    reopened = Warehouse(spark, warehouse.path)
    compacted = reopened.signals.read()
    ingest.ingest_feeds(RawFeeds.read(spark, small_dir), reopened, run="first")
    later = make_staged_signal(spark, signal, source_id="later")
    assert [
        reopened.append_signals(later, label) for label in ("live@0", "live@1")
    ] == [0, 1]
    assert assert_valid_signal_ids(reopened.signals.read(), compacted).count() == 1


def test_every_geojson_file_stands_alone_and_a_new_export_replaces_the_old(
    spark, awkward_dir, tmp_path
):
    signals = read_signals(spark, awkward_dir)
    registrations = read_registry(spark, awkward_dir)
    publishing.export_geojson(signals.limit(5), registrations, tmp_path)
    counts = publishing.export_geojson(
        signals, registrations, tmp_path, features_per_file=300
    )
    files = list(
        Path(publishing.get_current_export_path(spark, tmp_path)).glob("*/*.json")
    )
    collections = [
        json.loads(file.read_text("utf-8"), parse_constant=pytest.fail)
        for file in files
    ]
    assert len(files) > 5
    assert all(
        list(own) == ["type", "features"] and own["type"] == "FeatureCollection"
        for own in collections
    )
    features = {
        feature["id"]: feature for own in collections for feature in own["features"]
    }
    assert len(features) == counts["written"] == signals.count() - counts["set_aside"]
    in_mumbai = features[signals.where("latitude = 19.076").first().signal_id]
    assert in_mumbai["type"] == "Feature"
    assert in_mumbai["geometry"] == {"type": "Point", "coordinates": [72.8777, 19.076]}
    set_aside = Table(spark, tmp_path / "set_aside").read()
    assert (
        set_aside.where("reason = 'invalid_position'").count()
        == counts["set_aside"]
        > 0
    )
