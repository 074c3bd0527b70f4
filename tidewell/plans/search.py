"""Spatial searches: batched radius queries, nearest neighbours and buoy-to-station matchups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tidewell.functions.ellipsoid import short_distance, surface_point
from tidewell.functions.times import calendar_date, seconds_between
from tidewell.functions.values import finite_or_null
from tidewell.operators.circles import index_circles, join_circles
from tidewell.operators.coverings import assign_neighbour_groups
from tidewell.operators.dedupe import first_per_key
from tidewell.operators.geodesic import with_distance_to
from tidewell.operators.joins import balanced_join
from tidewell.operators.nearest import find_nearest_candidates
from tidewell.operators.ordered import partition_into_chunks, with_adjacent_values
from tidewell.operators.projection import fence, filter_located, readings
from tidewell.plans.standard import PROXIMITY_CENTRE
from tidewell.schema import DRIFTER_READING, POSITION, STATION_READING
from tidewell.sources.inputs import read_signals, read_table

_TARGET_COLUMNS = ["target_latitude", "target_longitude"]


class SavedSearches:
    """Radius and time-range searches, indexed once and reused across batches. A null period bound is open-ended.

    Identical searches share a ``question`` hash and are evaluated once, so duplicates add no matching cost.
    """

    def __init__(self, searches: DataFrame):
        criteria = [*POSITION, "radius_m", "period_start", "period_end"]
        # xxhash64 skips nulls, so include null flags to distinguish which criteria are missing.
        hashed_searches = searches.withColumn(
            "question", xxhash64(*criteria, *map(isnull, criteria))
        )
        self._askers = hashed_searches.select("search_id", "question")
        self._index = index_circles(
            hashed_searches.select("question", *criteria).distinct()
        )

    def answer(
        self, df: DataFrame, row_id: str, group_key: str, *aggregates: Column
    ) -> DataFrame:
        """Aggregate matching rows by ``search_id`` and ``group_key``. ``df`` needs position and timestamp columns."""
        timestamp = col("timestamp")
        in_period = timestamp.between(
            coalesce("period_start", timestamp), coalesce("period_end", timestamp)
        )
        matches = join_circles(df, self._index, [row_id], ["question"], in_period)
        return self._askers.join(
            matches.groupBy("question", group_key).agg(*aggregates), "question"
        ).drop("question")


def batch_region_search(signals: DataFrame, searches: DataFrame) -> DataFrame:
    """Evaluate all searches in one pass over the signals and return a summary per search and feature type."""
    value = finite_or_null("normalized_value").alias("value")
    return SavedSearches(searches).answer(
        signals.select("signal_id", "timestamp", *POSITION, "feature_type", value),
        "signal_id",
        "feature_type",
        count("*").alias("signal_count"),
        count("value").alias("measured_count"),
        avg("value").alias("avg_value"),
        F.max("timestamp").alias("latest_signal"),
    )


def find_nearest_sites(
    signals: DataFrame, searches: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` measurement sites nearest to each search centre, with no distance limit.

    Sites are ranked by distance rounded to centimetres, then by latitude and longitude.
    """
    sites = (
        readings(signals)
        .groupBy(*POSITION)
        .count()
        .toDF(*_TARGET_COLUMNS, "signal_count")
    )
    centres = filter_located(searches).select("search_id", *POSITION)
    rank_window = Window.partitionBy("search_id").orderBy(
        rint(col("distance_m") * 100), *_TARGET_COLUMNS
    )
    return (
        find_nearest_candidates(centres, sites, k, ["search_id"], _TARGET_COLUMNS)
        .withColumn("site_rank", row_number().over(rank_window))
        .filter(col("site_rank") <= k)
        .select(
            "search_id",
            col("site_rank").cast("long"),
            *_TARGET_COLUMNS,
            "distance_m",
            "signal_count",
        )
        .withColumnsRenamed(dict(zip(_TARGET_COLUMNS, POSITION)))
    )


def find_nearest_station(signals: DataFrame, stations: DataFrame) -> DataFrame:
    """Each drifting-buoy signal with its nearest station, in whole centimetres. Ties go to the lowest code."""
    drifters = filter_located(signals, DRIFTER_READING).select("signal_id", *POSITION)
    if filter_located(stations).isEmpty():
        return drifters.selectExpr(
            "signal_id", "string(null) AS station_code", "double(null) AS distance_m"
        )
    targets = (
        filter_located(stations)
        .groupBy(*POSITION)
        .agg(F.min("station_code"))
        .toDF(*_TARGET_COLUMNS, "station_code")
    )
    nearest = F.min(struct(rint(col("distance_m") * 100), "station_code", "distance_m"))
    return (
        find_nearest_candidates(drifters, targets, 1, ["signal_id"], _TARGET_COLUMNS)
        .groupBy("signal_id")
        .agg(nearest.alias("nearest"))
        .select("signal_id", "nearest.station_code", "nearest.distance_m")
    )


def find_buoy_matchups(
    signals: DataFrame, radius_m: float = 50_000, max_seconds: int = 1800
) -> DataFrame:
    """Each drifting-buoy reading with the station reading closest in time, among those near it in space and time.

    The stations around a buoy are first named by a few groups. The buoy is then slotted into each group's timeline and
    compared only with the reading before and the reading after, however many stations report and however often.
    """
    sort_keys = ["timestamp", "signal_id"]
    partition_keys = ["group", "day"]
    reading_cols = [*sort_keys, "value", "point"]
    drifters, stations = (
        fence(
            readings(signals, feature_type)
            .select(*sort_keys, "normalized_value", surface_point())
            .toDF(*reading_cols)
        )
        for feature_type in (DRIFTER_READING, STATION_READING)
    )
    timestamp = col("timestamp")
    tolerance = expr(f"INTERVAL {int(max_seconds)} SECONDS")
    days = explode(
        sequence(
            calendar_date(timestamp - tolerance), calendar_date(timestamp + tolerance)
        )
    )
    drifter_groups, station_groups = assign_neighbour_groups(
        drifters.withColumn("day", days),
        stations.withColumn("day", calendar_date()),
        radius_m,
        ["day"],
        ["signal_id"],
    )
    candidates = balanced_join(
        station_groups,
        drifter_groups.select(*partition_keys).distinct(),
        partition_keys,
        "left_semi",
        row_id=["signal_id"],
    )
    deduplicated = first_per_key(
        candidates, [*partition_keys, "timestamp"], "signal_id"
    ).withColumn("is_station", lit(True))
    chunks = partition_into_chunks(
        drifter_groups.withColumn("is_station", lit(False)).unionByName(deduplicated),
        partition_keys,
        sort_keys,
    )
    with_adjacent = with_adjacent_values(
        chunks,
        partition_keys,
        sort_keys,
        when(col("is_station"), struct(*reading_cols)),
        "before",
        "after",
    )
    pairs = with_adjacent.filter("NOT is_station").select(
        *reading_cols, explode(array("before", "after")).alias("station")
    )
    return _select_closest_in_time(pairs, max_seconds)


def _select_closest_in_time(pairs: DataFrame, max_seconds: int) -> DataFrame:
    seconds_apart = seconds_between("station.timestamp", "timestamp")
    match = struct(
        F.abs(seconds_apart).alias("gap"),
        col("station.signal_id").alias("station_signal_id"),
        short_distance("point", "station.point").alias("distance_m"),
        seconds_apart.alias("seconds_apart"),
        (col("value") - col("station.value")).alias("value_difference"),
    )
    closest = (
        pairs.filter(F.abs(seconds_apart) <= max_seconds)
        .groupBy("signal_id")
        .agg(F.min(match).alias("best"))
    )
    return closest.select("signal_id", "best.*").drop("gap")


def geodesic_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored signal's distance from Mumbai, or null if its position is invalid."""
    return with_distance_to(
        read_signals(spark, data_dir).select("signal_id", *POSITION), *PROXIMITY_CENTRE
    )


def batch_region_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved searches."""
    return batch_region_search(
        read_signals(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def nearest_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five measurement sites nearest to each saved search."""
    return find_nearest_sites(
        read_signals(spark, data_dir), read_table(spark, data_dir, "search_requests")
    )


def nearest_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station of every drifting-buoy signal."""
    return find_nearest_station(
        read_signals(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def buoy_matchups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drifting-buoy readings with station readings within 50 km and 30 minutes."""
    return find_buoy_matchups(read_signals(spark, data_dir))
