"""Tests for scalar parsing and formatting functions. The malformed inputs are synthetic."""

import math
import random
from datetime import datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import split

from tests.awkward_tables import INVALID_NUMBERS, VALID_NUMBERS
from tidewell.feeds.groundwater import parse_seasons
from tidewell.functions import point_text, text, times, values
from tidewell.schema import DOUBLE, TEXT, TIME, columns
from tidewell.session import create_local_dataframe


def evaluate(spark, function, inputs, data_type=TEXT):
    df = create_local_dataframe(
        spark, [(value,) for value in inputs], columns(cell=data_type)
    )
    return [row[0] for row in df.select(function("cell")).collect()]


def check(spark, function, cases, data_type=TEXT):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_parse_number(spark):
    check(
        spark,
        text.parse_number,
        {
            **{raw: float(raw) for raw in VALID_NUMBERS},
            **dict.fromkeys(INVALID_NUMBERS),
        },
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE ", max_size=7), min_size=50, max_size=200))
def test_parse_number_matches_python_float(spark, inputs):
    def parse_finite_float(raw):
        try:
            return float(raw) if math.isfinite(float(raw)) else None
        except ValueError:
            return None

    assert evaluate(spark, text.parse_number, inputs) == [
        parse_finite_float(raw) for raw in inputs
    ]


def test_missing_markers_match_exactly(spark):
    unchanged = {raw: raw for raw in ("MM", " NA", "na", " ", "none")}
    check(
        spark,
        text.null_if_missing,
        {**dict.fromkeys(text.MISSING_MARKERS), **unchanged},
    )


def test_is_dry(spark):
    check(
        spark,
        text.is_dry,
        {"Dry": True, "  DRY ": True, "dry well": False, "dry\n": False, None: False},
    )


def test_timestamps_from_parts(spark):
    def parse_parts(column):
        return times.timestamp_from_parts(
            *(split(column, ",")[index] for index in range(4))
        )

    cases = {
        "2024,1,7,30": datetime(2024, 1, 7, 0, 30),
        "2024.0, 02,29,1400.9": datetime(2024, 2, 29, 14),
        "2024,3,10,230": datetime(2024, 3, 10, 2, 30),
        "1,1,1,0": datetime(1, 1, 1),
    }
    invalid = ["2023,2,29,0", "2024,1,1,2400", "2024,1,1,1260", "2024,1,1,-100"]
    invalid += ["0,1,1,0", "10000,1,1,0", "2024,1,,0"]
    check(spark, parse_parts, {**cases, **dict.fromkeys(invalid)})


def test_timestamps_from_text(spark):
    iso_variants = [
        "2024-03-10 02:20:00",
        " 2024-03-10T02:20 ",
        "2024-03-10 02:20Z",
        "2024-03-10T02:20:00-10:00",
    ]
    invalid = [
        "2024-03-10Z",
        "2024-02-30",
        "2024-3-10",
        "2024-03-10 02",
        "2024-03-10 02:20:60",
    ]
    invalid += ["0000-01-01", "now", None]
    cases = dict.fromkeys(
        [*iso_variants, "03/10/2024 02:20"], datetime(2024, 3, 10, 2, 20)
    )
    check(
        spark,
        times.timestamp_from_text,
        {**cases, "2024-03-10": datetime(2024, 3, 10), **dict.fromkeys(invalid)},
    )


def test_custom_timestamp_formats(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 20)
    cases = {" 10.03.2024 02:20": dst_gap_time, "2024-03-10 02:20": dst_gap_time}
    invalid = dict.fromkeys(
        ["30.02.2024 02:20", "10.03.2024 02:20 or so", "1.3.2024 2:20", "", None]
    )
    check(
        spark,
        lambda column: times.timestamp_from_text(column, ["dd.MM.yyyy HH:mm"]),
        {**cases, **invalid},
    )


def test_season_labels_parse_consistently_as_values_and_column_names(spark):
    valid = {
        "premonsoon_2015": datetime(2015, 6, 1),
        "Post-monsoon_2022 (m.b.g.l)": datetime(2022, 11, 1),
        " PRE_monsoon_level_2030 (a_1)": datetime(2030, 6, 1),
    }
    invalid = [
        "monsoon_2019",
        "premonsoon_method",
        "Pre-monsoon_15",
        "Pre-monsoon 2015",
        "monsoon_pre_2015",
    ]
    check(spark, times.season_timestamp, {**valid, **dict.fromkeys(invalid)})
    assert parse_seasons([*invalid, *reversed(valid)]) == [
        (time.date(), label) for label, time in valid.items()
    ]


def test_timestamp_arithmetic_ignores_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 250)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 5)
    check(spark, times.hour_start, {dst_gap_time: datetime(2024, 3, 10, 2)}, TIME)
    check(spark, times.month_start, {dst_gap_time: datetime(2024, 3, 1)}, TIME)
    check(
        spark,
        times.epoch_seconds,
        {dst_gap_time: 1_710_037_805, pre_epoch_time: -1},
        TIME,
    )
    check(
        spark,
        lambda ts: times.seconds_between(times.month_start(ts), ts),
        {dst_gap_time: 786_605.00025},
        TIME,
    )


def test_rounding(spark):
    cases = {
        1.0005: 1.001,
        -1.0005: -1.001,
        16.000499999999995: 16.001,
        1e-300: 0.0,
        1e300: 1e300,
        None: None,
    }
    check(spark, values.round_decimal, cases, DOUBLE)
    check(
        spark, values.whole_kilometres, {2500.0: 2.0, 3500.0: 4.0, 2500.1: 3.0}, DOUBLE
    )
    check(spark, values.grid_index, {-162.279: -163, 0.5: 0, -0.5: -1}, DOUBLE)


def test_formats_coordinates_in_shortest_positional_notation(spark):
    rng = random.Random(0)
    numbers = [round(rng.uniform(-360, 360), rng.randrange(12)) for _ in range(2000)]
    numbers += [0.0, -0.0, 72.0, 0.001, 0.0001, -1.25e-9, 1e7, 123456789.125]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, point_text.plain_decimal, numbers, DOUBLE) == expected
