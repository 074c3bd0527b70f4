"""Small input tables of edge cases. All data, including the corrupted cells, is synthetic.

Covers NaN and infinity, the poles and the antimeridian, duplicate keys, timestamps in DST gaps, and exact boundary
values.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidewell.schema import (
    DRIFTER_READING,
    GROUNDWATER_LEVEL,
    INPUT_TABLES,
    LONG,
    STATION_READING,
    TEXT,
    columns,
)

NAN, INF = float("nan"), float("inf")

SEASONS = [
    f"{season}monsoon_{year}"
    for year in range(2015, 2023)
    for season in ("pre", "post")
]
WELL_METADATA_COLUMNS = [
    "well_id",
    "state_name",
    "district_name",
    "well_depth",
    "latitude",
    "longitude",
]
WELL_FEED_SCHEMA = columns(
    row_no=LONG,
    **dict.fromkeys(
        [*WELL_METADATA_COLUMNS, *SEASONS, "monsoon_2019", "premonsoon_method"], TEXT
    ),
)
SCHEMAS = {**INPUT_TABLES, "well_feed": WELL_FEED_SCHEMA}

VALID_NUMBERS = ["+8.5", ".5", "14.", "007.25", "1.2e1", " 3 ", "-0.35", "0"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "MM",
    "NA",
    "5d",
    "1,5",
    "0x1p3",
    "1_000",
    "NaN",
    "inf",
    "1e999",
]
INVALID_NUMBERS += ["٣", "7\n", "\t7", "É"]
POSITIONS = [
    (19.076, 72.8777),
    (19.1, 72.9),
    (90.0, 0.0),
    (89.999, 120.0),
    (-89.97, 10.0),
    (0.0, 0.0),
    (31.6, 179.999),
]
DISTANT_POSITIONS = [
    (31.6, -179.999),
    (31.6, 180.0),
    (-19.076, -107.1223),
    (-19.3, -107.0),
    (-45.0, -60.0),
]
INVALID_POSITIONS = [(95.0, 10.0), (10.0, 200.0), (NAN, 5.0), (5.0, INF)]
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    signals = _make_signals(rng)
    drifter_rows = _make_drifter_feed(rng)
    station_rows = _make_station_feed(rng)
    well_rows = _make_well_feed(rng)
    return {
        "marine_signals": signals,
        "dataset_registry": _make_registry(),
        "staged_signals": _make_staged_signals(rng, signals),
        "drifter_feed": drifter_rows,
        "station_feed": station_rows,
        "well_feed": well_rows,
        "stations": _make_stations(),
        "feed_files": _files(rng, drifter_rows, station_rows, well_rows),
        "registration_requests": _make_requests(rng),
        "search_requests": _make_searches(rng),
        "survey_file_blocks": _blocks(rng, well_rows),
    }


def _assign_random_ids(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    """Add ``received_at`` and shuffled, unique, non-contiguous IDs, some negative and some wider than 32 bits."""
    ids = [
        id_ if id_ < len(rows) else id_ + 2**40
        for id_ in range(-6, 3 * len(rows) - 6, 3)
    ]
    rng.shuffle(ids)
    return [
        {**row, id_column: id_, "received_at": datetime(2025, 1, 1)}
        for row, id_ in zip(rows, ids)
    ]


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _jitter_position(
    rng: random.Random, position: tuple[float, float], max_degrees: float
) -> tuple[float, float]:
    latitude = position[0] + rng.uniform(-max_degrees, max_degrees)
    longitude = (position[1] + rng.uniform(-max_degrees, max_degrees) + 180) % 360 - 180
    return round(
        latitude if abs(latitude) < 90 else 2 * position[0] - latitude, 5
    ), round(longitude, 5)


def _make_signals(rng: random.Random) -> list[dict]:
    rows = []

    def add_signal(
        feature_type: str,
        position: tuple[float, float],
        timestamp: datetime,
        value: float,
    ) -> None:
        row = {
            "source_id": _maybe_edge_case(
                rng, f"S{rng.randrange(400)}", [None, "", "S1 "]
            ),
            "timestamp": timestamp,
            "latitude": position[0],
            "longitude": position[1],
            "geom": _maybe_edge_case(
                rng, f"POINT({position[1]} {position[0]})", [None, ""], 0.05
            ),
            "feature_type": feature_type,
            "normalized_value": _maybe_edge_case(
                rng, value, [None, NAN, INF, -INF, 999.0], 0.06
            ),
            "source_reference": rng.choice(["a source ", "", None, "é"]),
            "dataset_id": rng.choice([1, 2, 5, 77, None]),
            "confidence_score": rng.choice(
                [0.85, 0.8500001, 0.9, 0.0, -1.0, None, NAN, INF]
            ),
            "created_at": timestamp + timedelta(days=rng.uniform(-1, 400)),
        }
        rows.extend([row] * _maybe_edge_case(rng, 1, [2, 3], 0.04))

    for village in POSITIONS + DISTANT_POSITIONS[:1]:
        for site in [village] + [
            _jitter_position(rng, village, 0.008) for _ in range(9)
        ]:
            for year in rng.sample(range(2015, 2023), rng.randrange(1, 7)):
                for month in (6, 11):
                    timestamp = datetime(
                        year,
                        month,
                        _maybe_edge_case(rng, 1, [2]),
                        _maybe_edge_case(rng, 0, [13], 0.03),
                    )
                    add_signal(
                        GROUNDWATER_LEVEL, site, timestamp, round(rng.uniform(2, 30), 2)
                    )
    for position in POSITIONS[:3] + POSITIONS[-1:]:
        timestamp, value = DST_GAP_TIMESTAMP - timedelta(hours=3), 20.0
        for step in range(260):
            timestamp += timedelta(
                minutes=(
                    rng.choice([0, 10, 20])
                    if step < 60
                    else rng.choice([600, 1440, 1440, 1441])
                )
            )
            value = (
                value
                if 15 <= step % 50 < 27
                else round(20 + 3 * abs(step % 80 - 40) / 40 + rng.random(), 1)
            )
            add_signal(STATION_READING, position, timestamp, value)
        for _ in range(40):
            timestamp = DST_GAP_TIMESTAMP + timedelta(
                minutes=5 * rng.randrange(-50, 120),
                microseconds=_maybe_edge_case(rng, 0, [1]),
            )
            add_signal(
                DRIFTER_READING,
                _jitter_position(rng, position, 0.45),
                timestamp,
                round(rng.uniform(15, 25), 1),
            )
    boundary_timestamps = [
        datetime(2022, 12, 31),
        datetime(2022, 12, 31, 0, 0, 1),
        datetime(2020, 1, 1),
        datetime(1969, 5, 5, 5),
    ]
    for position in POSITIONS + DISTANT_POSITIONS + INVALID_POSITIONS + [(-0.0, 0.0)]:
        for feature_type in (
            DRIFTER_READING,
            STATION_READING,
            "Groundwater_Level",
            "groundwater_level ",
            "",
            "salinité",
        ):
            add_signal(feature_type, position, rng.choice(boundary_timestamps), 0.1)
    return _assign_random_ids(rng, "signal_id", rows)


def _make_registry() -> list[dict]:
    entries = [
        (1, "A", "high"),
        (2, "A", "low"),
        (5, "a ", "medium"),
        (9, "unused", "low"),
        (2**33, "A", "high"),
    ]
    return [
        {
            "dataset_id": id_,
            "source": source,
            "schema_version": "1.0",
            "trust_level": trust_level,
            "ingested_at": DST_GAP_TIMESTAMP,
        }
        for id_, source, trust_level in entries
    ]


def _make_staged_signals(rng: random.Random, signals: list[dict]) -> list[dict]:
    wkt_points = (" point ( 1  2e0 ) ", "POINT(2 1)", "POINT(1,2)")
    edge_case_overrides = [
        *(
            {name: None}
            for name in (
                "source_id",
                "timestamp",
                "latitude",
                "longitude",
                "feature_type",
            )
        ),
        *(
            {name: "😀" * size}
            for name in ("source_id", "source_reference")
            for size in (200, 201)
        ),
        *({"feature_type": "x" * size} for size in (100, 101)),
        *(
            {"latitude": position[0], "longitude": position[1]}
            for position in INVALID_POSITIONS
        ),
        *({"latitude": 2.0, "longitude": 1.0, "geom": wkt} for wkt in wkt_points),
        {"geom": "POINT(1e999 2)"},
        {"dataset_id": 77},
    ]
    id_counter = count()
    rows = []
    for load_id in range(120):
        for _ in range(rng.randrange(1, 5)):
            row = {**rng.choice(signals), "dataset_id": rng.choice([1, 5, None])}
            row = _maybe_edge_case(
                rng,
                {**row, "source_id": f"N{next(id_counter)}"},
                [row, row, *rows[-6:]],
                0.3,
            )
            value = rng.choice([row["normalized_value"], 7.5, 5000.0, NAN, None])
            rows.append(
                {
                    **row,
                    **_maybe_edge_case(rng, {}, edge_case_overrides, 0.2),
                    "load_id": load_id,
                    "normalized_value": value,
                }
            )
    return _assign_random_ids(rng, "row_no", rows)


def _make_drifter_feed(rng: random.Random) -> list[dict]:
    edge_case_times = ["30", "1400.0", "2400", "1260", "-30", "-0.5", "MM"]
    rows = []
    for buoy_id, origin in zip(
        ["a", "A", "", None, "pole", "line"],
        [*POSITIONS[:2], *POSITIONS[4:6], POSITIONS[3], POSITIONS[-1]],
    ):
        for _ in range(70):
            latitude, longitude = _jitter_position(rng, origin, 0.03)
            row = {
                "buoy_id": buoy_id,
                "year": _maybe_edge_case(
                    rng, "2021", ["2021.9", "1", "9999", "0", "20240", "yr", None], 0.08
                ),
                "month": _maybe_edge_case(rng, "03", ["1", "11", "2", "13", "1e10"]),
                "day": _maybe_edge_case(rng, "14", ["1", "11", "30", "0"]),
                "time": _maybe_edge_case(
                    rng, f"{rng.randrange(24):02}30", edge_case_times
                ),
                "latitude": _maybe_edge_case(
                    rng,
                    str(latitude),
                    ["95", "0.00001", *VALID_NUMBERS, *INVALID_NUMBERS],
                    0.1,
                ),
                "longitude": _maybe_edge_case(
                    rng, str(longitude), ["314.047", "1e7", "MM", None], 0.1
                ),
            }
            rows += [
                {**row, "water_temp": rng.choice(VALID_NUMBERS + INVALID_NUMBERS)}
                for _ in range(_maybe_edge_case(rng, 1, [2, 3]))
            ]
    return _assign_random_ids(rng, "row_no", rows)


def _make_station_feed(rng: random.Random) -> list[dict]:
    timestamp_formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%MZ",
        " %Y-%m-%d %H:%M:%S+05:30 ",
        "%m/%d/%Y %H:%M",
        "%Y-%m-%d",
    ]
    invalid_timestamps = [
        None,
        "",
        "2021-02-30",
        "2021-03-14Z",
        "2021-03-14 24:00",
        "2021-03-14 10:00:60",
        "2021-3-14",
    ]
    invalid_timestamps += [
        "0000-01-01",
        "2021-03-14 10:00:00.5",
        "2021-03-14 10",
        "14/03/2021 10:00",
        "2021-03-14 10:00\n",
        "2021",
    ]
    edge_case_codes = ["s0", "unknown", None, "L" * 190, "long name"]
    rows = []
    for _ in range(400):
        day_offset = _maybe_edge_case(rng, 0, range(-12, 12), 0.3)
        timestamp = DST_GAP_TIMESTAMP + timedelta(
            days=day_offset, minutes=rng.choice([0, 0, 20, 40, 90])
        )
        row = {
            "station_code": _maybe_edge_case(
                rng, rng.choice(["S0", "S1", "S7"]), edge_case_codes
            ),
            "timestamp": _maybe_edge_case(
                rng,
                timestamp.strftime(rng.choice(timestamp_formats)),
                invalid_timestamps,
            ),
            "water_temp": rng.choice(VALID_NUMBERS * 3 + INVALID_NUMBERS),
            "wind_speed": rng.choice([" ", "NA", None]),
            "tide": rng.choice(["", "#N/A", "null", None]),
        }
        rows.append(row)
    return _assign_random_ids(rng, "row_no", rows)


def _make_stations() -> list[dict]:
    stations = [
        (f"S{i}", position, "Mooring é")
        for i, position in enumerate(POSITIONS + INVALID_POSITIONS[:2] + POSITIONS[:2])
    ]
    stations += [
        ("L" * 190, (1.0, 1.0), "long code"),
        ("long name", (2.0, 2.0), "n" * 201),
        ("É", POSITIONS[0], "twin"),
    ]
    return [
        {
            "station_code": code,
            "latitude": position[0],
            "longitude": position[1],
            "source_reference": name,
        }
        for code, position, name in stations
    ]


def _make_well_feed(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(90):
        edge_case_rate = rng.choice([0, 0.2, 0.8])
        row = {
            "well_id": _maybe_edge_case(
                rng,
                f"W{rng.randrange(60)}",
                [None, "NA", "nan", " W1", "é" * 184, 'W "x", y'],
                0.25,
            ),
            "state_name": rng.choice(["Élan", "élan ", "Other", "", None]),
            "district_name": rng.choice(["North", " NORTH", "South", None]),
            "well_depth": rng.choice(["40", "0", "-3", "deep", None]),
            "latitude": _maybe_edge_case(
                rng, rng.choice(["19.5", "19.50", "-89.5"]), ["95", "MM", None]
            ),
            "longitude": _maybe_edge_case(rng, "72", ["-107.9", "200", ""]),
            "monsoon_2019": "800",
        }
        edge_case_values = (
            ["Dry", " DRY ", "dry"] * 8
            + ["200.5", "2.05"]
            + VALID_NUMBERS
            + INVALID_NUMBERS
        )
        rows.append(
            {
                **row,
                **{
                    name: _maybe_edge_case(
                        rng,
                        f"{rng.uniform(1, 40):.2f}",
                        edge_case_values,
                        edge_case_rate,
                    )
                    for name in SEASONS
                },
            }
        )
    return _assign_random_ids(rng, "row_no", rows)


def _files(
    rng: random.Random,
    drifter_rows: list[dict],
    station_rows: list[dict],
    well_rows: list[dict],
) -> list[dict]:
    well_header_map = {
        "Well_ID": "well_id",
        "Latitude": "latitude",
        "Longitude": "longitude",
        "Pre-monsoon_2015": SEASONS[0],
        "Premonsoon_2015": SEASONS[2],
        "Post-monsoon_2015 (mètres, b.g.l)": SEASONS[1],
        " POST_MONSOON_2022 ": SEASONS[15],
        "Monsoon_2019": "monsoon_2019",
        "Pre-monsoon_15": SEASONS[4],
    }
    drifter_header_map = {
        name: name
        for name in (
            "year",
            "month",
            "day",
            "time",
            "latitude",
            "longitude",
            "water_temp",
        )
    }
    station_header_map = {name: name for name in ("timestamp", "water_temp", "tide")}
    feed_specs = [
        ("drifting_buoy", drifter_rows, drifter_header_map),
        ("met_buoy", station_rows, station_header_map),
        ("groundwater", well_rows, well_header_map),
    ]
    rows = []
    for feed, records, header_map in feed_specs * 12 + [
        ("tide_gauge", station_rows, station_header_map)
    ]:
        headers = rng.sample(
            list(header_map), len(header_map) - _maybe_edge_case(rng, 0, [1, 2])
        ) + rng.sample(list(header_map), 1)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([[]] * _maybe_edge_case(rng, 0, [2]) + [headers])
        for record in rng.sample(records, _maybe_edge_case(rng, 12, [0])):
            cells = [record[header_map[name]] for name in headers[:-1]] + [
                "back\\",
                'two\nlines, "quoted"',
            ]
            writer.writerow(_maybe_edge_case(rng, cells, [cells[:2], [], headers]))
        encoding = (
            "latin-1" if feed == "groundwater" else rng.choice(["utf-8", "utf-8-sig"])
        )
        content = _maybe_edge_case(
            rng, buffer.getvalue(), [buffer.getvalue().rstrip()], 0.3
        ).encode(encoding, "replace")
        row = {
            "feed": feed,
            "file_name": "relevé 1.csv",
            "station_code": rng.choice(["S0", "S0", "long name", None]),
        }
        rows += [
            {
                **row,
                "content": _maybe_edge_case(rng, content, [None, b"", b"\r\n\n"], 0.1),
            }
        ] * _maybe_edge_case(rng, 1, [2])
    return _assign_random_ids(rng, "file_id", rows)


def _blocks(rng: random.Random, well_rows: list[dict]) -> list[dict]:
    buffer = io.StringIO()
    buffer.write(
        '\r\n\nWell_ID,Visit_Log,Latitude,Longitude,"Pre-monsoon_2015 (depth, mètres)",Post-monsoon_2015\n'
    )
    for well in well_rows:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        visit_log = rng.choice(["", '"', '""\r\n,"', "W1,,19.5,72,1,2\n" * 40])
        cells = [
            well["well_id"],
            visit_log,
            well["latitude"],
            well["longitude"],
            well[SEASONS[0]],
            well[SEASONS[1]],
        ]
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        ).writerow(cells)
    content = buffer.getvalue().rstrip().encode("latin-1", "replace")
    blocks = []
    block_no = -5000
    while content:
        size = rng.choice([0, 1, 1, 2, 3, 40, 200])
        block_no = block_no + rng.choice([1, 1, 700, 2**35])
        blocks = [*blocks, {"block_no": block_no, "content": content[:size]}]
        content = content[size:]
    return rng.sample(blocks, len(blocks))


def _make_requests(rng: random.Random) -> list[dict]:
    rows = [
        {
            "source": _maybe_edge_case(rng, "A", [None, "", "é" * 200, "é" * 201], 0.4),
            "schema_version": _maybe_edge_case(
                rng, None, ["", "v" * 20, "v" * 21], 0.3
            ),
            "update_frequency": _maybe_edge_case(
                rng, None, ["", "f" * 50, "f" * 51], 0.3
            ),
            "trust_level": rng.choice(["high", "low", None, None, "High", ""]),
            "notes": rng.choice([None, " "]),
        }
        for _ in range(80)
    ]
    return _assign_random_ids(rng, "request_no", rows)


def _make_searches(rng: random.Random) -> list[dict]:
    period_bounds = [None, None, None, DST_GAP_TIMESTAMP, datetime(2018, 6, 1)]
    rows = [
        {
            "latitude": position[0],
            "longitude": position[1],
            "radius_m": radius,
            "period_start": rng.choice(period_bounds),
            "period_end": rng.choice(period_bounds),
        }
        for position in POSITIONS
        + DISTANT_POSITIONS
        + INVALID_POSITIONS
        + [(None, 1.0)]
        for radius in [
            0.0,
            600.0,
            *rng.sample([3e4, 4e6, 1.9e7, 2.1e7, INF, NAN, -1.0, None], 2),
        ]
    ]
    return _assign_random_ids(rng, "search_id", rows + rows[:8])
