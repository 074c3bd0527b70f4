"""Tests for reading CSV files from tables and folders. All files, including the malformed ones, are synthetic."""

import csv
import gzip
import io
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tidewell.feeds import files
from tidewell.schema import INPUT_TABLES
from tidewell.session import create_local_dataframe, materialize
from tidewell.sources import csv_blocks, csv_files, csv_folders
from tidewell.sources.inputs import read_table


def as_csv(rows, line_terminator="\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def open_test_deliveries(spark, contents, feed="met_buoy"):
    rows = [
        (file_id, feed, "file.csv", None, content)
        for file_id, content in enumerate(contents)
    ]
    return files.open_deliveries(
        create_local_dataframe(spark, rows, INPUT_TABLES["feed_files"])
    )


def read_columns(sheets, column_names):
    records = csv_files.read_records(
        sheets,
        "file_id",
        *(csv_files.find_column_number(name).alias(name) for name in column_names),
    )
    return sorted(
        map(
            tuple,
            csv_files.with_fields(records, *column_names)
            .select("file_id", "record_no", *column_names)
            .collect(),
        )
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(st.text('a,"\r\n\\é ', max_size=6), min_size=2, max_size=4)),
        min_size=10,
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tables):
    sheets = open_test_deliveries(
        spark, [as_csv([["x", "y", "z"], *rows]).encode() for rows in tables]
    )
    assert read_columns(sheets, ["x", "y", "z"]) == [
        (file_id, record_no, *(cell or None for cell in [*row, ""][:3]))
        for file_id, rows in enumerate(tables)
        for record_no, row in enumerate(rows, 1)
    ]


def test_very_long_fields_and_records(spark):
    long_field = 'say "a",\n' * 50_000
    sheets = open_test_deliveries(
        spark, [as_csv([["x", "y"], [long_field, "1", *["2,"] * 50_000]]).encode()]
    )
    assert read_columns(sheets, ["x", "y"]) == [(0, 1, long_field, "1")]


def test_splitting_large_sheets_preserves_record_numbers(spark):
    sheets = open_test_deliveries(
        spark,
        [as_csv([["x"], *([i] for i in range(size))]).encode() for size in (2, 40, 41)],
    )
    split_df = csv_files.split_large_sheets(sheets, max_records=7)
    assert split_df.count() == 1 + 6 + 6
    assert read_columns(split_df, ["x"]) == read_columns(sheets, ["x"])
    assert_same_rows(files.check_headers(split_df), files.check_headers(sheets))


def test_malformed_files_do_not_affect_other_files(spark):
    sheets = open_test_deliveries(
        spark,
        [
            b'x,y\n"never closed,1\n2,3',
            b"x,y\n\xff\xfe,1",
            b"\xef\xbb\xbfy,x,x\r\n\r\n1,2,3",
        ],
    )
    assert read_columns(sheets, ["x", "y"])[-1] == (2, 1, "2", "1")


def test_large_files_are_read_in_pages_across_splits(
    spark, tmp_path, configure, many_partitions
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    rng = random.Random(0)
    cells = ["é", "1", 'say "a"', "one\ntwo", '"\n\n\n,\n"\n\n\n\n\n,x', '\n""\n']
    rows = [[str(i), rng.choice(cells), rng.choice(cells)] for i in range(300)]
    text = (
        "\n\n\n\n"
        + as_csv([["x", "y", "z"], *rows], "\n")
        + "19°04'30\",stray quote\n\n"
        + as_csv(rows)
    )
    (tmp_path / "a + 100% relevé.csv").write_bytes(text.encode("latin-1"))
    (tmp_path / "small.csv").write_bytes(b"z,x\n1,2")
    unpaged_df = csv_folders.read_folder(spark, tmp_path, is_latin1=True)
    paged_df = csv_folders.read_folder(
        spark, tmp_path, is_latin1=True, large_file_bytes=100, page_lines=3
    )
    assert read_columns(paged_df, ["x", "y", "z"]) == read_columns(
        unpaged_df, ["x", "y", "z"]
    )
    assert {
        row.record_count for row in paged_df.filter("first_record_no = 0").collect()
    } == {601, 1}
    assert paged_df.agg(F.max(F.size("records"))).first()[0] < 100


@pytest.mark.parametrize("large_file_bytes", [100, 10_000])
def test_unclosed_quote_is_reported_for_small_and_large_files(
    spark, tmp_path, large_file_bytes
):
    (tmp_path / "a.csv").write_text('x,y\n1,"never closed\n' + "2,3\n" * 300)
    sheets = csv_folders.read_folder(
        spark, tmp_path, large_file_bytes=large_file_bytes, page_lines=1
    )
    assert [(row.fault, row.records, row.record_count) for row in sheets.collect()] == [
        ("unclosed_quote", [], 0)
    ]


def test_quoted_field_spanning_many_pages_is_not_split(spark, tmp_path):
    multiline_field = "1,looks like a record\n" * 3000
    (tmp_path / "a.csv").write_text(
        as_csv([["x", "y"], ["1", multiline_field], *[["2", "a\nb"]] * 500], "\n")
    )
    sheets = materialize(
        csv_folders.read_folder(spark, tmp_path, large_file_bytes=100, page_lines=1)
    )
    assert read_columns(sheets, ["y"]) == [
        (1, 1, multiline_field),
        *((1, record_no, "a\nb") for record_no in range(2, 502)),
    ]
    assert sheets.agg(F.max(F.size("records"))).first()[0] == 1


def test_parses_blocks_split_at_any_byte_offset(spark):
    content = '\ufeff"x",y\r\n\r\n"é ""a"",\r\n",19°04\'30"\n"""","\U0001f30a"'.encode()
    rows = [(7 * offset, bytes([byte])) for offset, byte in enumerate(content)]
    blocks = create_local_dataframe(spark, rows, INPUT_TABLES["survey_file_blocks"])
    actual = read_columns(csv_blocks.parse_blocks(blocks, is_latin1=False), ["x", "y"])
    assert actual == [(1, 1, 'é "a",\r\n', "19°04'30\""), (1, 2, '"', "\U0001f30a")]


def test_reads_gzip_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress('"x",y\r\n"é\r\n",2\r\n'.encode("utf-8-sig"))
    )
    assert read_columns(csv_folders.read_folder(spark, tmp_path), ["x", "y"]) == [
        (1, 1, "é\r\n", "2")
    ]


def test_large_file_is_not_loaded_as_a_single_blob(spark, tmp_path, configure):
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    (tmp_path / "a.csv").write_text("x\n" + "1\n" * 100)
    assert (
        len(
            read_columns(
                csv_folders.read_folder(spark, tmp_path, large_file_bytes=100), ["x"]
            )
        )
        == 100
    )


def test_folder_source_matches_table_source(spark, awkward_dir, tmp_path):
    deliveries = read_table(spark, awkward_dir, "feed_files").filter(
        "length(content) > 0"
    )
    for mtime, row in enumerate(deliveries.orderBy("file_id").collect()):
        path = (
            tmp_path
            / row.feed
            / str(row.station_code)
            / f"relevé {row.file_id} (copy).CSV"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.content)
        os.utime(path, (mtime, mtime))
    folder_sheets = files.read_feed_folders(
        spark, {feed_dir.name: str(feed_dir) for feed_dir in tmp_path.iterdir()}
    )
    for reader in (files.buoy_records, files.well_cells):
        assert_same_rows(
            reader(folder_sheets).drop("file_id", "station_code"),
            reader(files.open_deliveries(deliveries)).drop("file_id", "station_code"),
        )
