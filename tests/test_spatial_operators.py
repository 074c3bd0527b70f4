"""Test spatial joins against brute force, using clusters dense enough to exercise the finer grid levels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.comparing import group_members_by_label
from tests.globe import pairwise_within_distance, scatter, integrate_geodesic
from tidewell.functions.ellipsoid import surface_point
from tidewell.operators.chains import with_single_linkage_clusters
from tidewell.operators.circles import index_circles, join_circles
from tidewell.operators.coverings import assign_neighbour_groups
from tidewell.operators.geodesic import with_distance
from tidewell.operators.nearest import SETTLED_PAIRS, find_nearest_candidates
from tidewell.operators.neighbour_median import with_neighbour_median


def positions_with_ids(positions: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(positions, columns=["latitude", "longitude"]).reset_index(
        names="id"
    )


def get_verified_candidates(spark, origin_areas, target_areas) -> pd.DataFrame:
    """Return candidates for 20 origins and 1,000 targets per area, asserting they include the three nearest targets."""
    rng = np.random.default_rng(1)
    origins = positions_with_ids(
        np.vstack([scatter(rng, *area, 20) for area in origin_areas])
    )
    targets = positions_with_ids(
        np.vstack([scatter(rng, *area, 1000) for area in target_areas])
    ).add_prefix("target_")
    candidates = find_nearest_candidates(
        spark.createDataFrame(origins),
        spark.createDataFrame(targets),
        3,
        ["id"],
        ["target_id"],
    )
    all_pairs = spark.createDataFrame(origins.merge(targets, how="cross"))
    expected = with_distance(
        all_pairs, ("latitude", "longitude"), ("target_latitude", "target_longitude")
    )

    def get_nearest_three(pairs):
        return (
            pairs.sort_values(["id", "distance_m"])
            .groupby("id")
            .head(3)[["id", "target_id"]]
            .to_numpy()
            .tolist()
        )

    candidates = candidates.toPandas()
    assert get_nearest_three(candidates) == get_nearest_three(expected.toPandas())
    return candidates


def test_nearest_neighbour_search_prunes_candidates(spark):
    clusters = [((20, 75), 3000), ((89.9, 0), 2e4), ((0, 180), 2e5)]
    assert (
        len(get_verified_candidates(spark, [*clusters, ((0, 0), 1.9e7)], clusters))
        < 80 * 3000 / 10
    )


def test_candidates_are_pruned_for_antipodal_cluster(spark):
    candidates = get_verified_candidates(
        spark, [((-40, -20), 2e6), ((-20, -105), 5e4)], [((20, 75), 3000)] * 3
    )
    assert candidates.groupby("id").size().max() <= SETTLED_PAIRS < 3000


def test_candidates_are_pruned_for_two_metre_cluster(spark):
    candidates = get_verified_candidates(spark, [((20, 75), 3000)], [((20, 75), 1)] * 3)
    assert candidates.groupby("id").size().max() <= SETTLED_PAIRS


@pytest.mark.parametrize("apart, groups", [(503.5, 1), (504.1, 2)])
def test_single_linkage_merges_compact_clusters_only_within_threshold(
    spark, apart, groups
):
    rng = np.random.default_rng(6)
    centres = np.column_stack(integrate_geodesic(20, 75, 0.3, np.array([0, apart])))
    points = positions_with_ids(
        np.vstack([scatter(rng, centre, 2, 1000) for centre in centres])
    )
    assert (
        len(
            group_members_by_label(
                with_single_linkage_clusters(
                    spark.createDataFrame(points), 500, ["id"]
                ),
                "group",
                "id",
            )
        )
        == groups
    )


def test_neighbour_groups_compactly_cover_exactly_the_sites_within_radius(spark):
    rng = np.random.default_rng(5)
    positions = np.vstack(
        [scatter(rng, (10, 180), 600, 20), scatter(rng, (10, 180), 150, 2500)]
    )
    df = spark.createDataFrame(positions_with_ids(positions)).withColumns(
        {"point": surface_point(), "day": col("id") % 2}
    )
    origin_groups, site_groups = assign_neighbour_groups(
        df.where("id < 20"), df.where("id >= 20"), 500, ["day"], ["id"]
    )
    pairs = origin_groups.join(
        site_groups.selectExpr("group", "day", "id AS site"), ["group", "day"]
    ).select("id", "site")
    expected = [
        (i, j)
        for i, j in np.argwhere(pairwise_within_distance(positions, 500)[:20])
        if j >= 20 and i % 2 == j % 2
    ]
    assert sorted(pairs.collect()) == expected
    assert origin_groups.count() < len(expected) / 3


def test_circle_join_is_accurate_to_one_centimetre_at_all_radii(spark):
    rng = np.random.default_rng(2)
    circles = positions_with_ids(scatter(rng, (0, 0), 1.9e7, 40)).assign(
        radius_m=np.geomspace(1, 1.99e7, 40)
    )
    cases = circles.loc[circles.index.repeat(10)].assign(inside=[True, False] * 200)
    distances_m = cases.radius_m + np.where(cases.inside, -0.01, 0.01)
    points = positions_with_ids(
        np.column_stack(
            integrate_geodesic(
                cases.latitude,
                cases.longitude,
                rng.uniform(0, 6.28, 400),
                distances_m,
                500,
            )
        )
    )
    points = points.assign(made_for=cases.id.to_numpy(), inside=cases.inside.to_numpy())
    index = index_circles(
        spark.createDataFrame(circles.rename(columns={"id": "circle"}))
    )
    matches = join_circles(
        spark.createDataFrame(points),
        index,
        ["id"],
        ["circle"],
        expr("circle = made_for"),
    )
    assert (
        sorted(row.id for row in matches.collect()) == points[points.inside].id.tolist()
    )


def test_single_linkage_matches_brute_force_near_distance_threshold(spark):
    rng = np.random.default_rng(3)
    centres = np.column_stack(
        integrate_geodesic(10, 179.99, 1.0, np.cumsum([0, 610, 622, 560, 900]))
    )
    line = np.column_stack(
        integrate_geodesic(
            89.95, 0, 0.0, np.cumsum([499.99] * 25 + [500.01] + [499.99] * 10), 20
        )
    )
    positions = np.vstack(
        [line, *(scatter(rng, centre, 60, 300) for centre in centres)]
    )
    adjacency, labels = pairwise_within_distance(positions, 500), np.arange(
        len(positions)
    )
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    clustered = with_single_linkage_clusters(
        spark.createDataFrame(positions_with_ids(positions)), 500, ["id"]
    )
    expected = {frozenset(np.flatnonzero(labels == label).tolist()) for label in labels}
    assert group_members_by_label(clustered, "group", "id") == expected
    assert len(expected) == 5


@pytest.mark.parametrize(
    "limits",
    [{}, {"sparse_candidates": 20, "block_rows": 300}, {"sparse_candidates": 0}],
)
def test_neighbour_medians_in_sparse_and_dense_areas(spark, limits):
    rng = np.random.default_rng(4)
    areas = [
        ((20, 75), 700, 1100),
        ((20, 75), 5, 200),
        ((-90, 0), 400, 60),
        ((0, 180), 4000, 80),
    ]
    positions = np.vstack(
        [[(-90, 0), (-90, 90)], *(scatter(rng, *area) for area in areas)]
    )
    sites = positions_with_ids(positions).assign(
        level=rng.integers(0, 200, len(positions)) / 4
    )
    adjacency = pairwise_within_distance(positions, 500) & ~np.eye(
        len(positions), dtype=bool
    )
    result = sites.merge(
        with_neighbour_median(
            spark.createDataFrame(sites), "level", 500, **limits
        ).toPandas()
    )
    np.testing.assert_array_equal(result.neighbour_count, adjacency.sum(axis=1))
    np.testing.assert_array_equal(
        result.neighbour_median, [sites.level[mask].median() for mask in adjacency]
    )
