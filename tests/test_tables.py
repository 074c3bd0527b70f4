from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tidewell.operators.geodesic import within_radius
from tidewell.schema import LONG, columns
from tidewell.session import new_scratch_path, get_checkpoint_dir
from tidewell.sources.folders import Folder
from tidewell.sources.tables import KeyedTable, Table
from tidewell.sources.warehouse import Warehouse


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_and_replace_with_idempotency_labels(spark, tmp_path):
    table = Table(spark, tmp_path / "a [table]", columns(id=LONG))
    assert ids(table.read()) == []
    assert [
        table.append(spark.range(2), "first"),
        table.append(spark.range(9), "first"),
    ] == [2, 0]
    assert [table.append(spark.range(0)), table.append(spark.range(5, 6))] == [0, 1]
    before_df = table.read()
    table.replace(before_df.filter("id > 0"))
    assert ids(Table(spark, tmp_path / "a [table]").read()) == [1, 5]
    assert ids(before_df) == [0, 1, 5]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, fail_at_write):
    table = Table(spark, tmp_path, columns(id=LONG))
    fail_at_write(1)
    with pytest.raises(OSError):
        table.append(spark.range(3), "load")
    assert list(tmp_path.glob("*/*.parquet"))
    assert ids(table.read()) == []
    assert table.append(spark.range(3), "load") == 3
    assert ids(table.read()) == [0, 1, 2]


def test_replace_retains_only_latest_batch_label_per_stream(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path, columns(id=LONG))
    for label in ("load", "live@0", "live@1", "live@2"):
        table.append(spark.range(1), label)
    table.replace(table.read())
    files_read, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name) or read_text(folder, name),
    )
    reopened = Table(spark, tmp_path)
    assert [
        reopened.has(label)
        for label in ("load", "live@0", "live@2", "live@3", "other@0")
    ] == [True] * 3 + [False] * 2
    assert len(files_read) == 1


def test_folder_discards_only_paths_it_created(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    owned_name = folder.new_name("part")
    other_name = Folder(spark, tmp_path).new_name("part")
    for name in (owned_name, other_name):
        (tmp_path / name).mkdir()
    assert [folder.discard(name) for name in (owned_name, other_name, "")] == [
        True,
        False,
        False,
    ]
    assert folder.names() == [other_name]


def test_compaction_preserves_concurrent_appends(spark, tmp_path):
    table, stream_table = (Table(spark, tmp_path, columns(id=LONG)) for _ in range(2))
    stream_table.append(spark.range(2))

    def append_during_compaction(df):
        for row_id in (2, 3):
            stream_table.append(spark.range(row_id, row_id + 1))
        return df

    assert table.compact(append_during_compaction)[0].rows == 2
    stream_table.append(spark.range(4, 5))
    assert (
        ids(table.read())
        == ids(stream_table.read())
        == ids(Table(spark, tmp_path).read())
        == [0, 1, 2, 3, 4]
    )


def test_keyed_table_upserts_deletes_and_compacts_versions(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, columns(id=LONG, total=LONG), ["id"], max_parts=2
    )
    table.update(spark.range(3).withColumn("total", lit(1)))
    table.update(
        spark.range(1).selectExpr("id", "0 AS total", "true AS gone"), removed="gone"
    )
    for label in ("a", "a", "b"):
        table.merge(
            spark.range(2, 4).withColumn("total", lit(10)), label, total=F.sum("total")
        )
    assert dict(table.read().collect()) == {1: 1, 2: 21, 3: 20}
    assert len(table.versions.parts()) == 2


def test_warehouse_views_support_sql_queries(spark, small_dir, tmp_path):
    Warehouse.copy_of(spark, small_dir, tmp_path)
    Warehouse(spark, tmp_path).create_views()
    assert (
        spark.sql(
            "SELECT count(*) FROM marine_signals JOIN dataset_registry USING (dataset_id)"
        ).first()[0]
        > 0
    )
    nearby_df = within_radius(
        spark.table("marine_signals"), 19.07, 72.87, metres=50_000
    )
    assert (
        0
        < spark.sql("SELECT max(distance_m) FROM {near}", near=nearby_df).first()[0]
        <= 50_000
    )
    with pytest.raises(FileExistsError):
        Warehouse.copy_of(spark, small_dir, tmp_path)


def test_checkpoint_dir_is_required_outside_local_mode():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    context.master = "local[2]"
    assert Path(
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    ).is_dir()
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "grid").startswith(
        "hdfs:///shared/tidewell/grid-"
    )
