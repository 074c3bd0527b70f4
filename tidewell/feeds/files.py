"""Read the three feeds from CSV files, using each file's own header and its feed's encoding.

Files are parsed into *sheets* (see ``sources.csv_files``) from a table of file contents, from folders, or from the
blocks of a single large file.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tidewell.feeds import drifter, groundwater, station
from tidewell.feeds.catalog import DRIFTER, FEEDS, GROUNDWATER, STATION, Feed
from tidewell.functions.text import strip_non_word_characters
from tidewell.functions.times import season_timestamp
from tidewell.operators.joins import SizedTable
from tidewell.session import run_concurrently
from tidewell.sources import csv_blocks, csv_files, csv_folders

BUOY_COLUMNS = [
    "year",
    "month",
    "day",
    "time",
    "timestamp",
    "latitude",
    "longitude",
    "water_temp",
]
SKIP_REASONS = ["no_timestamp", "unknown_station", "no_position"]

_FILE_COLUMNS = ["file_id", "feed", "file_name", "station_code"]
_LATIN1_FEEDS = [feed.name for feed in FEEDS if feed.is_latin1]


def open_deliveries(files_df: DataFrame) -> DataFrame:
    """Parse a table of ``file_id``, ``feed``, ``file_name``, ``station_code`` and ``content`` into sheets."""
    return csv_files.parse_files(
        files_df.select(*_FILE_COLUMNS, "content"), col("feed").isin(_LATIN1_FEEDS)
    )


def read_feed_folders(
    spark: SparkSession, feed_paths: Mapping[str, str], station_code: str | None = None
) -> DataFrame:
    """Read sheets from one folder or file per feed name. Each feed's files are numbered in arrival order.

    The station code is taken from each file's parent folder name, unless ``station_code`` overrides it for all files.
    """
    feed_dfs = [
        csv_folders.read_folder(spark, path, feed in _LATIN1_FEEDS).withColumn(
            "feed", lit(feed)
        )
        for feed, path in feed_paths.items()
    ]
    return reduce(DataFrame.unionByName, feed_dfs).withColumn(
        "station_code", resolve_station_code(station_code)
    )


def read_file_blocks(
    blocks_df: DataFrame, feed: Feed, station_code: str | None = None
) -> DataFrame:
    """Parse a single file, given as a table of ``block_no`` and ``content``, into sheets."""
    metadata = {"feed": feed.name, "file_name": None, "station_code": station_code}
    sheets = csv_blocks.parse_blocks(blocks_df, feed.is_latin1)
    return sheets.withColumns(
        {name: lit(value).cast("string") for name, value in metadata.items()}
    )


def read_inbox(spark: SparkSession, inbox: str, paths: Sequence[str]) -> DataFrame:
    """Return sheets for the given files in ``<inbox>/<feed>/``, plus all inbox files that Spark's readers skip."""
    feed = regexp_extract(
        "file_name", f".*/({'|'.join(feed.name for feed in FEEDS)})/", 1
    )
    sheets = csv_folders.read_paths(spark, paths, feed.isin(_LATIN1_FEEDS))
    all_sheets = sheets.unionByName(
        csv_folders.list_skipped_files(spark, inbox)
    ).withColumn("feed", feed)
    return all_sheets.withColumn("station_code", resolve_station_code())


def resolve_station_code(station_code: str | None = None) -> Column:
    """Return ``station_code`` for station files, defaulting to the parent folder name in ``file_name``."""
    code = (
        try_element_at(split("file_name", "/"), lit(-2))
        if station_code is None
        else lit(station_code)
    )
    return when(col("feed") == STATION.name, code)


def check_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per file with its ``missing_columns`` and ``status``, which is ``ok`` if it can be loaded."""
    status_df = _with_status(sheets.filter(col("first_record_no") == 0))
    return status_df.select(*_FILE_COLUMNS, "status", "missing_columns", "record_count")


def buoy_records(sheets: DataFrame, names: Sequence[str] = BUOY_COLUMNS) -> DataFrame:
    """Extract the named columns from buoy file records as raw strings. Columns missing from a file are null."""
    records_df = csv_files.read_records(
        sheets.filter(col("feed").isin(DRIFTER.name, STATION.name)),
        "file_id",
        "feed",
        "station_code",
        *(csv_files.find_column_number(name).alias(name) for name in names),
    )
    return csv_files.with_fields(records_df, *names).select(
        "file_id", "record_no", "feed", "station_code", *names
    )


def well_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot well files to one row per record and monsoon column. Season labels are parsed once per file."""

    def parse_season_column(label: Column, index: Column) -> Column:
        season = struct(
            (index + 1).alias("column_no"),
            label.alias("season_label"),
            season_timestamp(label).alias("season_time"),
            strip_non_word_characters(label).alias("season_suffix"),
        )
        return when(_mentions_monsoon(label), season)

    names = {name.lower(): name for name in GROUNDWATER.required_columns}
    records_df = csv_files.read_records(
        sheets.filter(col("feed") == GROUNDWATER.name),
        "file_id",
        array_compact(transform("header", parse_season_column)).alias("seasons"),
        *(
            csv_files.find_column_number(header_name).alias(name)
            for name, header_name in names.items()
        ),
    )
    cells_df = (
        csv_files.with_fields(records_df, *names)
        .select("*", inline("seasons"))
        .drop("seasons")
    )
    return csv_files.with_fields(
        cells_df.withColumn("raw_value", col("column_no")), "raw_value"
    ).select(
        "file_id",
        "record_no",
        col("column_no").cast("long"),
        *names,
        "season_label",
        "season_time",
        "raw_value",
        "season_suffix",
    )


def normalize(
    sheets: DataFrame, stations: DataFrame | SizedTable, formats: Sequence[str] = ()
) -> dict[Feed, DataFrame]:
    """Normalize loadable files into signals. Deduplication keeps the earliest file, then record, then column."""
    loadable_df = _filter_loadable(sheets)
    normalizers = {
        DRIFTER: drifter.normalize,
        STATION: lambda df: station.normalize(df, stations, formats),
        GROUNDWATER: groundwater.normalize_cells,
    }
    signal_dfs = run_concurrently(
        sheets.sparkSession,
        lambda feed: normalizers[feed](_read_raw_rows(loadable_df, feed)),
        normalizers,
    )
    return dict(zip(normalizers, signal_dfs))


def compute_load_stats(
    sheets: DataFrame, stations: DataFrame | SizedTable, formats: Sequence[str] = ()
) -> DataFrame:
    """Return each file's ``status``, ``rows_read``, number of signal ``candidates`` and skip counts by reason.

    A skipped candidate is counted under the first matching ``SKIP_REASONS`` entry; for wells, position is checked first.
    """
    loadable_df = _filter_loadable(sheets)
    missing_position = isnull("latitude") | isnull("longitude")
    raw_dfs = {feed: _read_raw_rows(loadable_df, feed) for feed in FEEDS}
    timestamp_reason = when(isnull("timestamp"), "no_timestamp")
    station_df = station.join_stations(
        station.parse(raw_dfs[STATION], formats=formats), stations, "left"
    )
    cells_df = groundwater.parse(
        raw_dfs[GROUNDWATER], col("season_time").alias("timestamp")
    )
    skip_rules = [
        (
            DRIFTER,
            drifter.parse(raw_dfs[DRIFTER]),
            timestamp_reason.when(missing_position, "no_position"),
        ),
        (
            STATION,
            station_df,
            timestamp_reason.when(missing_position, "unknown_station"),
        ),
        (
            GROUNDWATER,
            cells_df,
            when(missing_position, "no_position").otherwise(timestamp_reason),
        ),
    ]
    reason_dfs = (
        df.select(lit(feed.name), "row_no.file_id", reason)
        for feed, df, reason in skip_rules
    )
    skip_counts = (
        reduce(DataFrame.union, reason_dfs)
        .toDF("feed", "file_id", "reason")
        .groupBy("feed", "file_id")
    )
    skip_counts = skip_counts.agg(
        *(count_if(col("reason") == name).alias(name) for name in SKIP_REASONS)
    )

    candidates_per_record = when(
        col("feed") == GROUNDWATER.name, size(F.filter("header", _mentions_monsoon))
    ).otherwise(1)
    candidate_count = when(
        col("status") == "ok", col("record_count") * candidates_per_record
    ).otherwise(0)
    count_cols = col("record_count").alias("rows_read"), candidate_count.alias(
        "candidates"
    )
    files_df = _with_status(sheets.filter("first_record_no = 0")).select(
        "feed", "file_id", "file_name", "status", *count_cols
    )
    return files_df.join(skip_counts, ["feed", "file_id"], "left").fillna(
        0, SKIP_REASONS
    )


def _filter_loadable(sheets: DataFrame) -> DataFrame:
    return _with_status(sheets).filter(col("status") == "ok")


def _read_raw_rows(loadable_df: DataFrame, feed: Feed) -> DataFrame:
    if feed == GROUNDWATER:
        return well_cells(loadable_df).withColumn(
            "row_no", struct("file_id", "record_no", "column_no")
        )
    records_df = buoy_records(
        loadable_df.filter(col("feed") == feed.name), feed.required_columns
    )
    return records_df.withColumn("row_no", struct("file_id", "record_no"))


def _mentions_monsoon(label: Column) -> Column:
    return label.rlike(f"(?i){groundwater.SEASON_KEYWORD}")


def _with_status(sheets: DataFrame) -> DataFrame:
    required_cols = coalesce(
        *(
            when(col("feed") == feed.name, lit(list(feed.required_columns)))
            for feed in FEEDS
        )
    )
    missing_cols = concat_ws(
        ",", array_except(required_cols, coalesce("header", array()))
    )
    status = (
        when(required_cols.isNull(), "unknown_feed")
        .when(col("fault").isNotNull(), col("fault"))
        .when(col("header").isNull(), "empty")
        .when(missing_cols != "", "missing_columns")
        .when(col("record_count") == 0, "no_rows")
        .otherwise("ok")
    )
    return sheets.withColumns({"status": status, "missing_columns": missing_cols})
