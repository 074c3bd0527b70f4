"""Feed metadata: provenance, trust level and file format."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tidewell.schema import (
    DRIFTER_READING,
    GROUNDWATER_LEVEL,
    NORMALIZED,
    STATION_READING,
)


@dataclass(frozen=True)
class Registration:
    """Provenance and trust level of a dataset."""

    source: str
    schema_version: str = "1.0"
    update_frequency: str = "unknown"
    trust_level: str = "medium"
    notes: str = ""


@dataclass(frozen=True)
class Feed:
    """A raw input feed. ``dataset_id`` is the id assigned when all feeds are loaded into an empty warehouse.

    The trust level rates the supplier and ``confidence`` rates the measurement; the two are independent.
    """

    name: str
    dataset_id: int
    feature_type: str
    confidence: float
    registration: Registration
    required_columns: tuple[str, ...] = ()
    is_latin1: bool = False

    def stamp(self, df: DataFrame, source_id: Column) -> DataFrame:
        """Add this feed's metadata to rows with a timestamp, position, ``geom`` and value to produce signals.

        ``source_reference`` defaults to the registered source name if the column is absent. ``file_id`` is preserved
        for rows read from files, where it is the first field of the ``row_no`` struct.
        """
        metadata_cols = {
            "source_id": source_id,
            "feature_type": lit(self.feature_type),
            "dataset_id": lit(self.dataset_id).cast("long"),
            "confidence_score": lit(float(self.confidence)),
        }
        if "source_reference" not in df.columns:
            metadata_cols["source_reference"] = lit(self.registration.source)
        has_file_id = dict(df.dtypes).get("row_no", "").startswith("struct<file_id:")
        return df.withColumns(metadata_cols).select(
            *NORMALIZED.names, *(["row_no.file_id"] if has_file_id else [])
        )


# Names, confidence scores and provenance stored with each feed's signals.
DRIFTER = Feed(
    name="drifting_buoy",
    dataset_id=1,
    feature_type=DRIFTER_READING,
    confidence=0.8,
    registration=Registration(
        "NOAA Drifting Buoy",
        update_frequency="hourly",
        trust_level="high",
        notes="Water temperature in °C along the tracks of drifting buoys.",
    ),
    required_columns=(
        "year",
        "month",
        "day",
        "time",
        "latitude",
        "longitude",
        "water_temp",
    ),
)

STATION = Feed(
    name="met_buoy",
    dataset_id=2,
    feature_type=STATION_READING,
    confidence=0.85,
    registration=Registration(
        "Moored weather stations",
        update_frequency="10-minutely",
        trust_level="high",
        notes="Water temperature in °C. Positions come from the list of stations.",
    ),
    required_columns=("timestamp", "water_temp"),
)

GROUNDWATER = Feed(
    name="groundwater",
    dataset_id=3,
    feature_type=GROUNDWATER_LEVEL,
    confidence=0.9,
    registration=Registration(
        "ATAL JAL Disclosed Ground Water Level India 2015-2022",
        update_frequency="seasonal (pre/post monsoon)",
        trust_level="medium",
        notes="Metres down to water, one signal per well and season. A dry well has no value.",
    ),
    required_columns=("Well_ID", "Latitude", "Longitude"),
    is_latin1=True,
)

FEEDS = (DRIFTER, STATION, GROUNDWATER)
