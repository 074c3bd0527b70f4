"""Tests for boundary conditions and tie-breaking in the analyses, with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.awkward_tables import SEASONS, WELL_FEED_SCHEMA
from tidewell.plans import (
    aquifers,
    drifters,
    grids,
    outliers,
    profile,
    registry,
    repairs,
    search,
    standard,
    stations,
    wells,
)
from tidewell.schema import (
    DRIFTER_READING,
    GROUNDWATER_LEVEL,
    INPUT_TABLES,
    REGISTRY,
    SIGNALS,
    STATION_READING,
)
from tidewell.session import create_local_dataframe

MIDNIGHT = datetime(2021, 6, 1)
NAN = float("nan")
# Length in metres of 0.01 degrees of longitude and latitude at the equator.
EAST_METRES, NORTH_METRES = 1113.1949, 1105.7428


@pytest.fixture
def signals(spark):
    """Factory for Mumbai station readings with IDs from 1. Each override is a scalar or a list of per-row values."""

    def build_signals(**overrides):
        row_count = max(
            len(value) for value in overrides.values() if isinstance(value, list)
        )
        defaults = {
            "timestamp": MIDNIGHT,
            "latitude": 19.07,
            "longitude": 72.87,
            "geom": "",
            "normalized_value": 1.0,
        }
        data = {
            **defaults,
            "signal_id": list(range(1, row_count + 1)),
            "feature_type": STATION_READING,
            **overrides,
        }
        columns = [
            value if isinstance(value, list) else [value] * row_count
            for value in map(data.get, SIGNALS.names)
        ]
        return create_local_dataframe(spark, zip(*columns), SIGNALS)

    return build_signals


def values(df, *columns):
    return sorted(
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    )


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-3) for row in rows]


def drifter_feed(spark, *fixes):
    """Build a drifter feed for 1 June 2021 from (buoy_id, hour, latitude, longitude) tuples."""
    rows = [
        (
            row_no,
            buoy_id,
            "2021",
            "6",
            "1",
            f"{hour}00",
            str(latitude),
            str(longitude),
            "MM",
            None,
            MIDNIGHT,
        )
        for row_no, (buoy_id, hour, latitude, longitude) in enumerate(fixes, 1)
    ]
    return create_local_dataframe(spark, rows, INPUT_TABLES["drifter_feed"])


def well_feed(spark, *well_specs):
    """Build a well feed from (well_id, district, levels) tuples, with levels starting at the first season."""
    records = (
        {
            "row_no": row_no,
            "well_id": well,
            "state_name": "Goa",
            "district_name": district,
            **dict(zip(SEASONS, levels)),
        }
        for row_no, (well, district, levels) in enumerate(well_specs)
    )
    return create_local_dataframe(
        spark,
        [map(row.get, WELL_FEED_SCHEMA.names) for row in records],
        WELL_FEED_SCHEMA,
    )


def registrations(spark):
    entries = [(1, "A", "high"), (2, "A", "low"), (3, "a", "low")]
    return create_local_dataframe(
        spark,
        [(*entry[:2], "1.0", None, entry[2], MIDNIGHT, None) for entry in entries],
        REGISTRY,
    )


def after(**offsets):
    ((unit, amounts),) = offsets.items()
    return [MIDNIGHT + timedelta(**{unit: amount}) for amount in amounts]


def test_period_filter_ends_at_start_of_last_day(signals):
    times = [
        datetime(2019, 12, 31, 23, 59),
        datetime(2020, 1, 1),
        datetime(2022, 12, 31),
        datetime(2022, 12, 31, 0, 1),
    ]
    assert values(standard.region_period(signals(timestamp=times)), "signal_id") == [
        2,
        3,
    ]


def test_proximity_search_uses_ellipsoidal_distance(signals):
    # On a sphere the first point would be 1,002 km away.
    df = signals(
        latitude=[28.09, 28.11, 19.076, 19.076],
        longitude=72.8777,
        geom=["", "", "", None],
    )
    assert values(standard.proximity_search(df), "signal_id", "distance_km") == [
        (1, 998.0),
        (3, 0.0),
    ]


def test_confidence_threshold_is_exclusive(signals):
    df = signals(confidence_score=[0.85, 0.8500001, None, NAN])
    assert values(standard.high_confidence(df), "signal_id") == [2]


@pytest.mark.parametrize(
    "readings, expected",
    [
        ([9.0], []),
        ([0.1] * 23, []),
        ([1.0] * 9 + [-50.0], []),
        ([1.0] * 9 + [50.0, NAN], [10]),
    ],
)
def test_anomalies_flag_only_high_outliers_in_multi_row_groups(
    signals, readings, expected
):
    assert (
        values(standard.anomalies(signals(normalized_value=readings)), "signal_id")
        == expected
    )


def test_constant_values_across_partitions_are_not_outliers(signals):
    df = signals(
        normalized_value=[0.1] * 23 + [0.7] * 59, latitude=[1.0] * 23 + [2.0] * 59
    )
    assert outliers.seasonal_anomalies(df, deviations=0).isEmpty()
    assert outliers.iterated_anomalies(df).isEmpty()


def test_iterated_anomalies_detect_masked_outlier(signals):
    df = signals(normalized_value=[1.0, 2.0] * 15 + [20.0, -5000.0])
    assert values(outliers.iterated_anomalies(df), "round_no", "normalized_value") == [
        (1, -5000.0),
        (2, 20.0),
    ]


def test_reporting_gap_must_exceed_24_hours(signals):
    df = signals(
        timestamp=after(hours=[0, 24, 48.5, 60, 80]),
        normalized_value=[1.0, 1.0, 1.0, None, 1.0],
    )
    assert values(stations.find_reporting_gaps(df), "gap_start", "gap_hours") == [
        (datetime(2021, 6, 2), 24.5)
    ]


def test_flags_stuck_runs_and_spikes_across_chunks_with_tied_timestamps(
    signals, many_partitions
):
    readings = [9.0] + [5.0] * 11 + [7.25] + [5.0] * 6 + [None] + [5.0] * 6 + [2.5, 5.0]
    flags = dict(
        values(
            stations.flag_sensor_quality(signals(normalized_value=readings)),
            "signal_id",
            "flag",
        )
    )
    assert flags == {
        **dict.fromkeys([*range(14, 20), *range(21, 27)], "stuck"),
        27: "spike",
    }


def test_missing_date_ends_warm_spell(signals):
    df = signals(
        timestamp=after(days=[*range(48), 49, 50]),
        normalized_value=[10.0] * 45 + [15.0] * 5,
    )
    spells = values(
        stations.find_warm_spells(df), "start_date", "day_count", "threshold"
    )
    assert spells == [(date(2021, 7, 16), 3, 10.0)]


def test_matchup_selects_nearest_time_then_lowest_id_across_midnight(signals):
    df = signals(
        feature_type=[STATION_READING] * 3 + [DRIFTER_READING] * 3,
        timestamp=after(minutes=[-10, 10, 1, 0, 40, 40.01]),
        latitude=[19.4, 19.07, 19.6, 19.07, 19.07, 19.07],
    )
    matches = values(
        search.find_buoy_matchups(df), "signal_id", "station_signal_id", "seconds_apart"
    )
    assert matches == [(4, 1, 600.0), (5, 2, 1800.0)]


def test_dense_regions_connect_diagonally_and_across_antimeridian(signals):
    df = signals(
        latitude=[0.1, 0.3, 0.3, 0.3], longitude=[179.9, 180.0, -179.7, -179.2]
    )
    regions = values(grids.dense_regions(df, min_signals=1), "lon_grid", "region_id")
    assert regions == [(-720, 1), (-719, 1), (-717, 4), (719, 1)]


def test_well_on_grid_node_dominates_interpolated_level(signals):
    df = signals(
        feature_type=GROUNDWATER_LEVEL,
        latitude=[20.0, 20.05],
        longitude=75.0,
        normalized_value=[4.0, 40.0],
    )
    surface = values(
        aquifers.level_surface(df), "node_latitude", "signal_count", "estimate"
    )
    assert surface == [(20.0, 2, pytest.approx(4.0, abs=1e-5)), (20.125, 1, 40.0)]


def test_repairs_only_unambiguous_position_errors(signals):
    suspect = {
        "latitude": [73.0, 0.0, 30.0, 99.0, 50.0],
        "longitude": [21.0, 0.0, 200.0, 10.0, 10.0],
    }
    df = signals(
        feature_type=GROUNDWATER_LEVEL,
        latitude=suspect["latitude"] + [21.5] * 10,
        longitude=suspect["longitude"] + [73.5] * 10,
    )
    actual = values(
        repairs.position_repairs(df),
        "signal_id",
        "problem",
        "repaired_latitude",
        "repaired_longitude",
    )
    assert actual == [
        (1, "swapped", 21.0, 73.0),
        (2, "placeholder", None, None),
        (3, "unwrapped", 30.0, -160.0),
        (4, "impossible", None, None),
    ]


def test_detects_swapped_coordinates_using_same_feature_type(signals):
    df = signals(
        feature_type=[STATION_READING, DRIFTER_READING] + [STATION_READING] * 49,
        latitude=[-162.279] * 2 + [23.445] * 49,
        longitude=[23.445] * 2 + [-162.279] * 49,
    )
    actual = values(
        repairs.position_repairs(df), "signal_id", "problem", "repaired_latitude"
    )
    assert actual == [(1, "swapped", 23.445), (2, "impossible", None)]


def test_duplicate_without_source_id_maps_to_row_with_source_id_or_first_row(signals):
    df = signals(
        source_id=[None, "S", None, None, None, "T"],
        normalized_value=[1.0, 1.0, None, None, 2.0, 1.0],
    )
    assert values(repairs.unnamed_repeats(df), "signal_id", "original_id") == [
        (1, 2),
        (4, 3),
    ]


def test_repairs_decimal_shift_to_match_seasonal_baseline(spark):
    pre_monsoon = ["20", "21", "195", "22", "0.23", "70", "19"]
    post_monsoon = ["5", "5", "50", "Dry", "", "", ""]
    feed = well_feed(
        spark,
        (
            "W",
            "North",
            [level for pair in zip(pre_monsoon, post_monsoon) for level in pair],
        ),
    )
    actual = values(
        repairs.decimal_slips(feed), "season", "usual_level", "places", "repaired_level"
    )
    assert actual == approx_rows(
        ("premonsoon_2017", 21, 1, 19.5), ("premonsoon_2019", 21, -2, 23)
    )


def test_track_jump_requires_excessive_speed_to_both_neighbours(spark):
    feed = drifter_feed(
        spark,
        *(
            ("a", hour, 0, lon)
            for hour, lon in enumerate([0, 0.01, 1.01, 0.02, 0.03, 5])
        ),
    )
    actual = values(repairs.track_jumps(feed), "row_no", "speed_in", "speed_out")
    assert actual == approx_rows((3, 100 * EAST_METRES / 3600, 99 * EAST_METRES / 3600))


def test_flags_consecutive_outlier_fixes_only_if_track_resumes(spark):
    tracks = {"returns": [0, 0.01, 5, 5.01, 0.04], "moved twice": [0, 0.01, 5, 5.01, 9]}
    fixes = [
        (buoy_id, hour, 0, lon)
        for buoy_id, track in tracks.items()
        for hour, lon in enumerate(track)
    ]
    assert values(repairs.track_jumps(drifter_feed(spark, *fixes)), "row_no") == [3, 4]


def test_track_metrics_handle_antimeridian_crossing_and_reversal(spark):
    fixes = [
        ("a", 4, 0, 180),
        ("a", 0, 0, 179.99),
        ("a", 2, 0, -179.98),
        ("a", 2, 5, 5),
        ("b", 1, 9, 9),
    ]
    feed = drifter_feed(spark, *fixes)
    actual = values(
        drifters.drifter_tracks(feed),
        "buoy_id",
        "fix_count",
        "path_m",
        "displacement_m",
        "max_speed",
    )
    assert actual == approx_rows(
        ("a", 3, 5 * EAST_METRES, EAST_METRES, 3 * EAST_METRES / 7200),
        ("b", 1, 0, 0, None),
    )


def test_surface_currents_exclude_segments_over_duration_or_speed_limit(spark):
    fixes = [
        (0, 0, 0.5),
        (1, 0, 0.49),
        (7, 0.06, 0.49),
        (14, 0.07, 0.49),
        (15, 0.5, 0.49),
    ]
    v_west = EAST_METRES / 3600
    v_north = NORTH_METRES / 3600
    currents = drifters.surface_currents(
        drifter_feed(spark, *(("a", *fix) for fix in fixes))
    )
    assert values(currents, *currents.columns) == approx_rows(
        (0, 0, 2, (v_west + v_north) / 2, -v_west / 2, v_north / 2)
    )


def test_hotspot_z_scores_include_neighbouring_cells(signals):
    df = signals(
        feature_type=GROUNDWATER_LEVEL,
        latitude=[0.1, 0.1, 0.3, 2.0],
        normalized_value=[0.0, 2.0, 2.0, 6.0],
    )
    stddev = math.sqrt(14 / 3)
    actual = values(
        grids.grid_hotspots(df), "lat_grid", "avg_value", "block_cells", "z_score"
    )
    assert actual == approx_rows(
        (0, 1, 2, -3 / stddev), (1, 2, 2, -3 / stddev), (8, 6, 1, 3 / stddev)
    )


def test_grid_pyramid_floors_indices_and_rolls_up_each_level(signals):
    df = signals(
        latitude=[-0.1, -0.1, -0.9, -4.5], normalized_value=[1.0, 3.0, 5.0, 7.0]
    )
    assert values(
        grids.grid_pyramid(df),
        "cell_size",
        "lat_grid",
        "signal_count",
        "site_count",
        "avg_value",
    ) == [
        *[(0.25, -18, 1, 1, 7), (0.25, -4, 1, 1, 5), (0.25, -1, 2, 1, 2)],
        *[
            (1, -5, 1, 1, 7),
            (1, -1, 3, 2, 3),
            (4, -2, 1, 1, 7),
            (4, -1, 3, 2, 3),
            (16, -1, 4, 3, 4),
        ],
    ]


def test_yearly_change_requires_consecutive_years(signals):
    times = [datetime(year, 1, 1) for year in (2015, 2016, 2016, 2018)]
    df = signals(timestamp=times, normalized_value=[5.0, 1.0, 3.0, 9.0])
    actual = values(
        grids.grid_yearly_change(df),
        "year",
        "reading_count",
        "avg_value",
        "yearly_change",
    )
    assert actual == [(2015, 1, 5, None), (2016, 2, 2, -3), (2018, 1, 9, None)]


def test_site_with_two_per_thousand_rows_is_heavy_hitter(signals):
    df = signals(latitude=[-1.0] * 4 + [95.0] * 9 + [i / 100 for i in range(1996)])
    assert values(
        profile.heavy_sites(df), "latitude", "approx_count", "total_signals"
    ) == [(-1, 4, 2000)]


def test_rolling_mean_weights_last_30_days_equally(signals):
    df = signals(
        timestamp=after(days=[0, 0.5, 29, 30]), normalized_value=[1.0, 3.0, 8.0, 10.0]
    )
    actual = values(
        stations.compute_station_daily_rolling(df),
        "avg_value",
        "min_value",
        "rolling_days",
        "rolling_avg",
    )
    assert actual == [(2, 1, 1, 2), (8, 8, 2, 5), (10, 10, 2, 9)]


def test_seasonal_model_recovers_noiseless_annual_cycle_from_four_months(signals):
    days = [0, 40, 100, 200, 0, 40, 100, 365]
    cycle = [
        20
        + 3 * math.sin(math.tau * day / 365.25)
        - 2 * math.cos(math.tau * day / 365.25)
        for day in days
    ]
    times = [datetime(1970, 1, 1) + timedelta(days=day) for day in days]
    df = signals(
        timestamp=times, normalized_value=cycle, latitude=[1.0] * 4 + [2.0] * 4
    )
    model_df = stations.fit_station_seasonal_model(df)
    actual = values(
        model_df,
        "latitude",
        "day_count",
        "mean_level",
        "sin_weight",
        "cos_weight",
        "rmse",
    )
    assert actual == approx_rows((1, 4, 20, 3, -2, 0))


def test_trends_and_recharge_use_only_survey_dates(signals):
    dates = [
        (2015, 6, 1),
        (2015, 6, 1),
        (2016, 6, 1),
        (2017, 6, 1),
        (2020, 6, 1),
        (2015, 11, 1),
        (2016, 11, 2),
    ]
    levels = [9.0, 11.0, 12.0, 14.0, 20.0, 6.5, 1.0]
    df = signals(
        feature_type=GROUNDWATER_LEVEL,
        timestamp=[datetime(*ymd) for ymd in dates],
        normalized_value=levels,
    )
    assert values(
        aquifers.well_trends(df), "season", "year_count", "avg_level", "slope"
    ) == approx_rows(("pre", 4, 14, 2))
    assert values(
        aquifers.monsoon_recharge(df), "year", "pre_level", "post_level", "rise"
    ) == [(2015, 10, 6.5, 3.5)]


def test_missing_value_ends_dry_spell_and_recovery_requires_numeric_level(spark):
    levels = ["Dry", " DRY ", None, "dry", "4", "dry", "dry", "dry", "MM"]
    feed = well_feed(spark, ("W", "North", levels), ("W", "", ["dry"] * 16))
    assert values(
        wells.find_dry_spells(feed),
        "first_season",
        "last_season",
        "season_count",
        "recovered",
    ) == [
        ("postmonsoon_2017", "postmonsoon_2018", 3, False),
        ("premonsoon_2015", "postmonsoon_2015", 2, True),
    ]


def test_districts_with_equal_median_decline_share_rank(spark):
    declines = [
        ("North", 1),
        (" NORTH", 4),
        ("South", 2.5),
        ("East", -1),
        ("East", 0),
        ("East", 50),
    ]
    specs = (
        (f"W{n}", district, ["10"] * 14 + [str(10 + decline)])
        for n, (district, decline) in enumerate(declines)
    )
    feed = well_feed(spark, *specs)
    actual = values(
        wells.rank_districts_by_depletion(feed),
        "district_name",
        "well_count",
        "median_fall",
        "fall_rank",
    )
    assert actual == [("east", 3, 0, 3), ("north", 2, 2.5, 1), ("south", 1, 2.5, 1)]


def test_weighted_trend_uses_only_positive_confidence_scores(spark, signals):
    scores = [0.75, 0.25, 0.0, None, NAN]
    df = signals(
        dataset_id=[1, 1, 1, 9, None],
        normalized_value=[1.0, 5.0, 9.0, 2.0, 4.0],
        confidence_score=scores,
    )
    trend = registry.trust_weighted_trend(df, registrations(spark))
    actual = values(trend, "trust_level", "reading_count", "avg_value", "weighted_avg")
    assert actual == [("high", 3, 5, 2), ("unregistered", 2, 3, None)]


def test_source_freshness_aggregates_across_registrations(spark, signals):
    df = signals(dataset_id=[1, 1, 9], created_at=after(hours=[-12, 60, 999]))
    result_df = registry.source_freshness(df, registrations(spark))
    assert values(result_df, *result_df.columns) == [
        ("A", 2, 1, 2, 2, MIDNIGHT, 1, 2.5),
        ("a", 1, 1, 3, 0, None, None, None),
    ]
