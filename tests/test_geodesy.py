import numpy as np
import pandas as pd
import pytest

from tests.globe import integrate_geodesic
from tidewell.functions import ellipsoid
from tidewell.operators.geodesic import with_distance, within_radius


@pytest.fixture(scope="module")
def journeys(spark):
    rng = np.random.default_rng(0)
    metres = np.concatenate(
        [
            np.geomspace(1, 3e5, 300),
            rng.uniform(3e5, 19.9e6, 300),
            rng.uniform(19e6, 19.9e6, 200),
        ]
    )
    start = {
        name: rng.uniform(-limit, limit, 800)
        for name, limit in (("lat1", 90), ("lon1", 180), ("heading", 3.14))
    }
    lat2, lon2 = integrate_geodesic(*start.values(), metres)
    return spark.createDataFrame(
        pd.DataFrame({**start, "lat2": lat2, "lon2": lon2, "walked": metres})
    )


def test_distance_and_bearing_match_integrated_geodesics(journeys):
    forward_df = with_distance(
        journeys, ("lat1", "lon1"), ("lat2", "lon2"), bearing="bearing"
    )
    result = with_distance(
        forward_df, ("lat2", "lon2"), ("lat1", "lon1"), "back"
    ).toPandas()
    np.testing.assert_allclose(result.distance_m, result.walked, rtol=0, atol=1e-4)
    np.testing.assert_allclose(result.back, result.distance_m, rtol=0, atol=1e-6)
    np.testing.assert_allclose(result.bearing, result.heading, rtol=0, atol=1e-4)


def test_approx_distance_is_exact_up_to_threshold(journeys):
    result = with_distance(
        journeys, ("lat1", "lon1"), ("lat2", "lon2"), exact_up_to=1e7
    ).toPandas()
    tolerance = np.where(result.walked <= 1e7, 1e-4, 0.002 * result.walked)
    assert ((result.distance_m - result.walked).abs() <= tolerance).all()


def test_chord_and_arc_bounds_hold_and_short_distance_is_accurate(journeys):
    points = {
        "a": ellipsoid.surface_point("lat1", "lon1"),
        "b": ellipsoid.surface_point("lat2", "lon2"),
    }
    chord = ellipsoid.chord("a", "b")
    distance_columns = {
        "chord": chord,
        "inner": ellipsoid.chord_lower_bound("walked"),
        "outer": ellipsoid.chord_upper_bound("walked"),
        "shortest": ellipsoid.arc_lower_bound(chord),
        "longest": ellipsoid.arc_upper_bound(chord),
        "short": ellipsoid.short_distance("a", "b"),
    }
    result = journeys.withColumns(points).withColumns(distance_columns).toPandas()
    assert result.chord.between(result.inner, result.outer).all()
    assert result.walked.between(result.shortest - 1e-6, result.longest + 1e-6).all()
    short_range = result[result.walked <= ellipsoid.SHORT_RANGE]
    np.testing.assert_allclose(short_range.short, short_range.walked, rtol=0, atol=1e-4)


@pytest.mark.parametrize("metres", [500, 50_000, ellipsoid.SHORT_RANGE])
def test_is_within_has_millimetre_accuracy(spark, metres):
    rng = np.random.default_rng(1)
    origins = pd.DataFrame(
        {
            "latitude": rng.uniform(-90, 90, 400),
            "longitude": 179.9,
            "inside": [True, False] * 200,
        }
    )
    distances = metres + np.where(origins.inside, -0.001, 0.001)
    lat2, lon2 = integrate_geodesic(
        origins.latitude, origins.longitude, rng.uniform(0, 6.3, 400), distances, 50
    )
    points = {
        "a": ellipsoid.surface_point(),
        "b": ellipsoid.surface_point("lat2", "lon2"),
    }
    pairs = spark.createDataFrame(origins.assign(lat2=lat2, lon2=lon2)).withColumns(
        points
    )
    assert (
        pairs.where(ellipsoid.is_within("a", "b", metres) == pairs.inside).count()
        == 400
    )


def test_distance_edge_cases(spark):
    cases = [
        (0.0, 0.0, 0.0, 1.0, 111_319.491),
        (0.0, 179.5, 0.0, -179.5, 111_319.491),
        (0.0, 0.0, 90.0, 0.0, 10_001_965.729),
        (19.076, 72.8777, 28.09, 72.8777, 998_334.812),
        (0.0, 0.0, 0.5, 179.7, 19_944_127.421),
        (0.0, 0.0, 0.0, 180.0, 20_003_931.459),
        (30.0, 10.0, -30.0, -170.0, 20_003_931.459),
        (90.0, 0.0, -90.0, 50.0, 20_003_931.459),
        (90.0, 0.0, 90.0, 50.0, 0.0),
        (5.0, 180.0, 5.0, -180.0, 0.0),
        (3.0, 3.0, 3.0, 3.0, 0.0),
        (90.1, 0.0, 0.0, 0.0, None),
        (0.0, float("nan"), 0.0, 0.0, None),
        (0.0, 0.0, None, 0.0, None),
    ]
    df = spark.createDataFrame(
        cases, "a double, b double, c double, d double, expected double"
    )
    for row in with_distance(df, ("a", "b"), ("c", "d")).collect():
        assert row.distance_m == (
            pytest.approx(row.expected, abs=0.005) if row.expected else row.expected
        ), row


@pytest.mark.parametrize(
    "centre, metres",
    [
        ((19.076, 72.8777), 1e6),
        ((70.0, 179.0), 2e6),
        ((-88.0, -179.9), 4e5),
        ((0.0, 0.0), 1.5e7),
    ],
)
def test_radius_search_has_centimetre_accuracy_at_all_bearings(spark, centre, metres):
    distances = np.tile([metres - 0.01, metres + 0.01], 180)
    latitude, longitude = integrate_geodesic(
        *centre, np.radians(np.arange(360)), distances, 500
    )
    boundary_df = spark.createDataFrame(
        pd.DataFrame(
            {"latitude": latitude, "longitude": longitude, "walked": distances}
        )
    )
    assert [
        row.walked for row in within_radius(boundary_df, *centre, metres).collect()
    ] == [metres - 0.01] * 180
