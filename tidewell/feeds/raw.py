"""Inputs for a single load: the three raw feed tables and the station lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidewell.feeds import drifter, groundwater, station
from tidewell.feeds.catalog import DRIFTER, GROUNDWATER, STATION, Feed
from tidewell.session import run_concurrently
from tidewell.sources.inputs import read_table


@dataclass(frozen=True)
class RawFeeds:
    """Raw feed tables of string columns, each with a ``row_no`` that records arrival order."""

    drifter_feed: DataFrame
    station_feed: DataFrame
    well_feed: DataFrame
    stations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RawFeeds":
        """Read the four input tables from ``data_dir``."""
        table_names = ("drifter_feed", "station_feed", "well_feed", "stations")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def normalized(self, formats: Sequence[str] = ()) -> dict[Feed, DataFrame]:
        """Return each feed's signals, with feeds in registration order. See ``station`` for ``formats``."""
        normalizers = {
            DRIFTER: lambda: drifter.normalize(self.drifter_feed),
            STATION: lambda: station.normalize(
                self.station_feed, self.stations, formats
            ),
            GROUNDWATER: lambda: groundwater.normalize(self.well_feed),
        }
        return dict(
            zip(
                normalizers,
                run_concurrently(
                    self.stations.sparkSession,
                    lambda feed: normalizers[feed](),
                    normalizers,
                ),
            )
        )

    def unified(self) -> DataFrame:
        """Union the signals of all feeds without validating or writing them."""
        return reduce(DataFrame.unionByName, self.normalized().values())
