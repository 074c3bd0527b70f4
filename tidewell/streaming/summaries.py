"""Summary tables maintained incrementally by streaming queries.

For bounded key spaces (grid cells, buoys), the running aggregate is kept in Spark's state store. For key spaces that
grow over time (hours, sessions), each micro-batch reads back only the rows it updates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from tidewell.feeds import drifter, station
from tidewell.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    hour_start,
    seconds_between,
)
from tidewell.operators.joins import sized
from tidewell.operators.keys import exclude_stored_keys
from tidewell.plans.standard import compute_grid_statistics
from tidewell.schema import DOUBLE, LONG, POSITION, TEXT, TIME, columns
from tidewell.session import new_scratch_path
from tidewell.sources.inputs import read_signals, read_table
from tidewell.sources.tables import KeyedTable, Table
from tidewell.streaming.batches import for_each_labelled_batch, upsert_aggregate_stream
from tidewell.streaming.replay import replay

_STAT_TYPES = {"avg_value": DOUBLE, "min_value": DOUBLE, "max_value": DOUBLE}


class DensityGrid:
    """Signal count and mean, minimum and maximum value per one-degree grid cell and feature type."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            lat_grid=LONG,
            lon_grid=LONG,
            feature_type=TEXT,
            signal_count=LONG,
            **_STAT_TYPES,
        )
        self.table = KeyedTable(
            spark, path, schema, ["lat_grid", "lon_grid", "feature_type"]
        )

    def follow(self, signals: DataFrame) -> DataStreamWriter:
        """Upsert grid statistics from a stream of signals."""
        return upsert_aggregate_stream(compute_grid_statistics(signals), self.table)


class LatestPositions:
    """The latest position fix for each drifting buoy by event time. Ties are broken by the lowest ``row_no``."""

    def __init__(self, spark: SparkSession, path: str):
        fix_types = {
            "timestamp": TIME,
            "latitude": DOUBLE,
            "longitude": DOUBLE,
            "normalized_value": DOUBLE,
        }
        self.table = KeyedTable(
            spark, path, columns(buoy_id=TEXT, row_no=LONG, **fix_types), ["buoy_id"]
        )

    def follow(self, drifter_feed: DataFrame) -> DataStreamWriter:
        """Upsert positions from the live feed. A late-arriving fix never overwrites a more recent one."""
        fix = struct(
            "timestamp",
            bitwise_not("row_no").alias("priority"),
            "row_no",
            *POSITION,
            "normalized_value",
        )
        latest_fixes = (
            drifter.parse_valid_fixes(drifter_feed)
            .groupBy("buoy_id")
            .agg(F.max(fix).alias("fix"))
        )
        return upsert_aggregate_stream(
            latest_fixes.select("buoy_id", "fix.*"), self.table
        )


class StationHourlyStats:
    """Temperature statistics per station and clock hour, with readings deduplicated within and across batches."""

    def __init__(self, spark: SparkSession, path: str):
        hourly_schema = columns(
            station_code=TEXT,
            hour_start=TIME,
            reading_count=LONG,
            measured_count=LONG,
            **_STAT_TYPES,
        )
        readings_schema = columns(
            station_code=TEXT, timestamp=TIME, normalized_value=DOUBLE
        )
        self.table = KeyedTable(
            spark, f"{path}/hours", hourly_schema, ["station_code", "hour_start"]
        )
        self.counted = Table(
            spark, f"{path}/counted_readings", readings_schema, monthly=True
        )

    def follow(self, station_feed: DataFrame, stations: DataFrame) -> DataStreamWriter:
        """Update hourly statistics from the live feed. Late-arriving readings count toward their event-time hour."""
        station_lookup = station.prepare_station_lookup(stations)

        def process_batch(batch_df: DataFrame, label: str) -> None:
            if not self.counted.has(label):
                readings = station.join_stations(
                    station.deduplicate_readings(batch_df), station_lookup, "left_semi"
                )
                if self.counted.parts():
                    readings = exclude_stored_keys(
                        readings, self.counted, station.IDENTITY
                    )
                self.counted.append(readings, label)
            measured_count = F.sum("measured_count")
            self.table.merge(
                self._hours_of(self.counted.read(label)),
                label,
                reading_count=F.sum("reading_count"),
                measured_count=measured_count,
                avg_value=try_divide(
                    F.sum(col("avg_value") * col("measured_count")), measured_count
                ),
                min_value=F.min("min_value"),
                max_value=F.max("max_value"),
            )

        return for_each_labelled_batch(station_feed, process_batch)

    @staticmethod
    def _hours_of(readings: DataFrame) -> DataFrame:
        return readings.groupBy("station_code", hour_start().alias("hour_start")).agg(
            count("*").alias("reading_count"),
            count("normalized_value").alias("measured_count"),
            avg("normalized_value").alias("avg_value"),
            F.min("normalized_value").alias("min_value"),
            F.max("normalized_value").alias("max_value"),
        )


class StationSessions:
    """Reporting sessions per station. A gap of more than ``gap_hours`` between consecutive rows starts a new one."""

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 24):
        schema = columns(
            station_code=TEXT, session_start=TIME, session_end=TIME, row_count=LONG
        )
        self.table = KeyedTable(spark, path, schema, ["station_code", "session_start"])
        self.gap_seconds = gap_hours * SECONDS_PER_HOUR

    def follow(self, station_feed: DataFrame, stations: DataFrame) -> DataStreamWriter:
        """Update sessions from the live feed. A late-arriving row may extend a session or merge two sessions."""
        station_lookup = station.prepare_station_lookup(stations)

        def process_batch(batch_df: DataFrame, label: str) -> None:
            if self.table.has(label):
                return
            readings = station.join_stations(
                station.parse(batch_df).dropna(subset="timestamp"),
                station_lookup,
                "left_semi",
            )
            new_spans = sized(self._spans_of(readings))
            stored_sessions = self.table.read_matching(new_spans, ["station_code"])
            all_spans = new_spans.rows.withColumn("new", lit(True)).unionByName(
                stored_sessions.withColumn("new", lit(False))
            )
            self.table.update(self._changes(all_spans), label, removed="absorbed")

        return for_each_labelled_batch(station_feed, process_batch)

    def _spans_of(self, readings: DataFrame) -> DataFrame:
        """Pre-aggregate readings into one span per station and time bucket to reduce rows for high-volume stations.

        The bucket width equals the session gap, so a station's readings in one bucket always share a session.
        """
        time_bucket = floor(epoch_seconds() / self.gap_seconds).alias("slot")
        spans = readings.groupBy("station_code", time_bucket).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("row_count"),
        )
        return spans.drop("slot")

    def _changes(self, spans: DataFrame) -> DataFrame:
        """Return new or updated sessions to upsert, plus superseded stored ones flagged ``absorbed`` for deletion."""
        station_window = Window.partitionBy("station_code").orderBy(
            "session_start", "new"
        )
        prev_max_end = F.max("session_end").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = spans.withColumn(
            "opens",
            coalesce(
                seconds_between(prev_max_end, "session_start") > self.gap_seconds,
                lit(True),
            ),
        ).withColumn("session", count_if("opens").over(station_window))
        session_window = Window.partitionBy("station_code", "session")
        merged_df = sessionized_df.withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "row_count": F.sum("row_count").over(session_window),
                "changed": F.max("new").over(session_window),
                "absorbed": ~col("opens"),
            }
        )
        return merged_df.filter("changed AND (opens OR NOT new)")


def stream_density_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored signals into a live density grid, and return it."""
    grid = DensityGrid(spark, new_scratch_path(spark, "density-grid"))
    signals = read_signals(spark, data_dir).select(
        "signal_id", *POSITION, "feature_type", "normalized_value"
    )
    replay([signals], "signal_id", grid.follow)
    return grid.table.read()


def stream_latest_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the drifting-buoy feed, and return each buoy's last known position."""
    positions = LatestPositions(spark, new_scratch_path(spark, "latest-positions"))
    replay([read_table(spark, data_dir, "drifter_feed")], "row_no", positions.follow)
    return positions.table.read()


def stream_station_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the station feed, and return the hourly statistics."""
    hourly_stats = StationHourlyStats(spark, new_scratch_path(spark, "station-hours"))
    stations = read_table(spark, data_dir, "stations")
    replay(
        [read_table(spark, data_dir, "station_feed")],
        "row_no",
        lambda feed: hourly_stats.follow(feed, stations),
    )
    return hourly_stats.table.read()


def stream_station_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the station feed, and return the sessions."""
    sessions = StationSessions(spark, new_scratch_path(spark, "station-sessions"))
    stations = read_table(spark, data_dir, "stations")
    replay(
        [read_table(spark, data_dir, "station_feed")],
        "row_no",
        lambda feed: sessions.follow(feed, stations),
    )
    return sessions.table.read()
