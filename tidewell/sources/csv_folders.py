"""Read folders of CSV files as sheets. Parsed records are the same regardless of file size or compression.

Spark's binary file source reads regular files whole, many per task. Its text source reads large files in splits and
decompresses compressed files, whose uncompressed size is unknown; their lines are then grouped into pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    xxhash64,
)

from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.operators.ordered import with_serial_ids
from tidewell.schema import TEXT, columns
from tidewell.session import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
)
from tidewell.sources import csv_blocks, csv_files
from tidewell.sources.folders import Folder, literal_pattern

LARGE_FILE_BYTES = 32 * 1024 * 1024
PAGE_LINES = 4096
FILES_PER_BATCH = 10_000

HIDDEN_NAME = "hidden_name"


def read_folder(
    spark: SparkSession,
    path: str,
    is_latin1: bool = False,
    large_file_bytes: int = LARGE_FILE_BYTES,
    page_lines: int = PAGE_LINES,
) -> DataFrame:
    """Return sheets for every file at or below ``path``: the union of ``read_paths`` and ``list_skipped_files``."""
    sheets_df = read_paths(spark, [path], lit(is_latin1), large_file_bytes, page_lines)
    return sheets_df.unionByName(list_skipped_files(spark, path))


def read_paths(
    spark: SparkSession,
    paths: Sequence[str],
    is_latin1: Column,
    large_file_bytes: int = LARGE_FILE_BYTES,
    page_lines: int = PAGE_LINES,
) -> DataFrame:
    """Return sheets for the files Spark reads at or below ``paths``, assigning ``file_id`` in arrival order.

    The result includes ``file_name``, which the ``is_latin1`` expression may reference.
    """
    patterns = list(map(literal_pattern, paths))
    is_large = (col("_metadata.file_size") > large_file_bytes) | col(
        "_metadata.file_name"
    ).rlike(r"\.(gz|bz2)\z")
    binary_df = _read_binary_files(spark, patterns)
    metadata_df = binary_df.select(
        _uri_to_path(), "modificationTime", is_large.alias("large")
    )
    listing_df, metrics = materialize_with_metrics(metadata_df, large=count_if("large"))
    files = sized(
        with_serial_ids(listing_df, "file_id", ["modificationTime", "file_name"]).drop(
            "modificationTime"
        )
    )
    file_ids = sized(
        files.rows.select(xxhash64("file_name").alias("name_hash"), "file_id")
    )

    small_files_df = _with_file_id(
        binary_df.filter(~is_large).select(_uri_to_path(), "content"),
        file_ids,
        "file_name",
    )
    sheets_df = csv_files.parse_files(small_files_df, is_latin1)
    if not metrics["large"]:
        return sheets_df
    lines_df = spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    pages_df = _with_file_id(
        _group_into_pages(lines_df, is_latin1, page_lines), file_ids, "page"
    )
    parsed_df = materialize(
        balanced_join(
            csv_blocks.parse_pages(pages_df),
            files,
            ["file_id"],
            row_id=["first_record_no"],
        )
    )
    empty_files_df = files.rows.filter("large").join(
        parsed_df.select("file_id").distinct(), "file_id", "left_anti"
    )
    return sheets_df.unionByName(
        parsed_df.unionByName(
            csv_files.create_empty_sheets(empty_files_df, lit(None))
        ).drop("large")
    )


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return an empty sheet with a null ``file_id`` for each file that Spark's readers silently skip.

    These are zero-byte files and files whose own or folder name starts with ``_`` or ``.``, which get the fault
    ``HIDDEN_NAME``. Such names mark files that are still being written, so they must be renamed before loading.
    """
    visible_df = _read_binary_files(spark, [literal_pattern(path)])
    uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " \n", visible_df._jdf.inputFiles()
    ).split()
    listing_df = create_local_dataframe(spark, zip(uris), columns(address=TEXT))
    empty_files_df = listing_df.select(_uri_to_path("address")).subtract(
        visible_df.select(_uri_to_path())
    )
    hidden_df = create_local_dataframe(
        spark, zip(Folder(spark, path).hidden_paths()), columns(file_name=TEXT)
    )
    skipped_df = csv_files.create_empty_sheets(empty_files_df, lit(None)).unionByName(
        csv_files.create_empty_sheets(hidden_df, lit(HIDDEN_NAME))
    )
    return skipped_df.withColumn("file_id", lit(None).cast("long"))


def stream_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``file_name`` of each new file at or below ``path``, up to ``FILES_PER_BATCH`` per micro-batch."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": FILES_PER_BATCH}
    stream_df = spark.readStream.load(
        literal_pattern(path), "binaryFile", schema, **options
    )
    return stream_df.select(col("path").alias("file_name"))


def _read_binary_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    return spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)


def _uri_to_path(uri_column: str = "_metadata.file_path") -> Column:
    """Decode a file URI to a plain path. Plus signs are literal in URIs, unlike in form encoding."""
    decoded = url_decode(replace(col(uri_column), lit("+"), lit("%2B")))
    return regexp_replace(decoded, "^file:/+", "file:/").alias("file_name")


def _with_file_id(df: DataFrame, file_ids: SizedTable, row_id: str) -> DataFrame:
    """Add ``file_id`` by joining on the file name's hash. Millions of hashes fit a broadcast, avoiding a shuffle."""
    hashed_df = df.withColumn("name_hash", xxhash64("file_name"))
    return balanced_join(hashed_df, file_ids, ["name_hash"], row_id=[row_id]).drop(
        "name_hash"
    )


def _group_into_pages(
    lines_df: DataFrame, is_latin1: Column, page_lines: int
) -> DataFrame:
    numbered_df = lines_df.select(
        _uri_to_path(),
        col("_metadata.file_block_start").alias("section"),
        monotonically_increasing_id().alias("line"),
        "value",
    ).withColumn(
        "text",
        concat(
            csv_files.decode_content(col("value").cast("binary"), is_latin1), lit("\n")
        ),
    )
    page_key = expr(f"struct(section, line div {int(page_lines)} AS number)").alias(
        "page"
    )
    page_text = array_join(sort_array(collect_list(struct("line", "text")))["text"], "")
    return numbered_df.groupBy("file_name", page_key).agg(page_text.alias("text"))
