"""Table schemas, keys and column length limits.

A *signal* is a single measurement with a position and a timestamp. All timestamps are timezone-naive
(``TIMESTAMP_NTZ``), so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema from the given column names and types, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


DRIFTER_READING = "drifting_buoy_reading"
STATION_READING = "meteorological_buoy_reading"
GROUNDWATER_LEVEL = "groundwater_level"

POSITION = ["latitude", "longitude"]
SIGNAL_KEY = ["source_id", "timestamp", "latitude", "longitude", "feature_type"]
TRUST_LEVELS = ["high", "medium", "low"]

# Maximum string length per column, in Unicode code points.
SIGNAL_TEXT_LIMITS = {"source_id": 200, "source_reference": 200, "feature_type": 100}
REGISTRY_TEXT_LIMITS = {"source": 200, "schema_version": 20, "update_frequency": 50}

_NORMALIZED_TYPES = {
    "source_id": TEXT,
    "timestamp": TIME,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "geom": TEXT,
    "feature_type": TEXT,
    "normalized_value": DOUBLE,
    "source_reference": TEXT,
    "dataset_id": LONG,
    "confidence_score": DOUBLE,
}

NORMALIZED = columns(**_NORMALIZED_TYPES)
SIGNALS = columns(signal_id=LONG, **_NORMALIZED_TYPES, created_at=TIME)
REGISTRY = columns(
    dataset_id=LONG,
    source=TEXT,
    schema_version=TEXT,
    update_frequency=TEXT,
    trust_level=TEXT,
    ingested_at=TIME,
    notes=TEXT,
)
REGISTRATION_REQUESTS = columns(
    request_no=LONG,
    source=TEXT,
    schema_version=TEXT,
    update_frequency=TEXT,
    trust_level=TEXT,
    notes=TEXT,
)

# The well feed is intentionally omitted: it gains two columns every year, so its schema is read from its files.
INPUT_TABLES = {
    "marine_signals": SIGNALS,
    "dataset_registry": REGISTRY,
    "registration_requests": REGISTRATION_REQUESTS,
    "staged_signals": columns(
        row_no=LONG, load_id=LONG, **_NORMALIZED_TYPES, received_at=TIME
    ),
    "drifter_feed": columns(
        row_no=LONG,
        buoy_id=TEXT,
        year=TEXT,
        month=TEXT,
        day=TEXT,
        time=TEXT,
        latitude=TEXT,
        longitude=TEXT,
        water_temp=TEXT,
        pressure=TEXT,
        received_at=TIME,
    ),
    "station_feed": columns(
        row_no=LONG,
        station_code=TEXT,
        timestamp=TEXT,
        water_temp=TEXT,
        air_temp=TEXT,
        wind_speed=TEXT,
        visibility=TEXT,
        tide=TEXT,
        received_at=TIME,
    ),
    "stations": columns(
        station_code=TEXT, latitude=DOUBLE, longitude=DOUBLE, source_reference=TEXT
    ),
    "feed_files": columns(
        file_id=LONG,
        feed=TEXT,
        file_name=TEXT,
        station_code=TEXT,
        content=BinaryType(),
        received_at=TIME,
    ),
    "survey_file_blocks": columns(block_no=LONG, content=BinaryType()),
    "search_requests": columns(
        search_id=LONG,
        latitude=DOUBLE,
        longitude=DOUBLE,
        radius_m=DOUBLE,
        period_start=TIME,
        period_end=TIME,
    ),
}
