import math

import numpy as np
import pytest

from tests.llm.corpus import sorted_rows, table, with_conflicting_columns
from tidewell.llm import embedding_duplicates
from tidewell.llm.embedding_duplicates import SearchConfig, find_embedding_duplicates
from tidewell.llm.quantizer import Index, Quantizer, l2_normalize

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def make_vectors_with_duplicates(count, dimensions):
    """Generate random vectors, neighbors on both sides of the threshold, a dense cluster, and exact and scaled copies."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(count, dimensions)))
    cluster = rotate_vectors(
        np.tile(base[-1], (count // 8, 1)), rng.uniform(0.96, 1, count // 8), rng
    )
    neighbors = rotate_vectors(
        base[: count // 2], rng.uniform(0.945, 0.96, count // 2), rng
    )
    return np.vstack([base, neighbors, cluster, base[:10], 7 * base[5:15]])


def brute_force_duplicates(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = np.arange(len(vectors))
    while (
        components
        != (min_labels := np.where(adjacency, components, len(components)).min(axis=1))
    ).any():
        components = min_labels
    return adjacency.sum(axis=1) - 1, components


def collect_duplicates(spark, vectors, config):
    result_df = find_embedding_duplicates(
        table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA), config
    )
    return np.array(
        result_df.orderBy("vec_id").select("n_links", "component_id").collect()
    ).T


def test_recall_near_threshold_against_brute_force(spark):
    vectors = make_vectors_with_duplicates(2400, 64)
    (n_links, components), (true_links, true_components) = collect_duplicates(
        spark, vectors, SearchConfig(list_size=16)
    ), brute_force_duplicates(vectors)
    assert (n_links <= true_links).all() and (
        true_components[components] == true_components
    ).all()
    assert (
        n_links[true_links == 1].mean() >= 0.97
        and n_links.sum() >= 0.97 * true_links.sum()
    )


def test_small_tiles_count_each_link_once(spark, no_broadcasts):
    vectors = make_vectors_with_duplicates(200, 7)
    assert (
        collect_duplicates(
            spark, vectors, SearchConfig(recall=1.0, list_size=100, tile_rows=40)
        )
        == brute_force_duplicates(vectors)
    ).all()


def test_dense_clusters_get_exact_link_counts_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    tiled_dfs = []
    original_in_tiles = embedding_duplicates.in_tiles
    centre = l2_normalize(rng.normal(size=(1, 16)))
    centres = np.vstack([centre, rotate_vectors(centre, np.array([0.95]), rng)]).repeat(
        [3000, 60], axis=0
    )
    boundary_vectors = rotate_vectors(centres[:30], np.full(30, 0.96), rng)
    vectors = np.vstack(
        [rotate_vectors(centres, rng.uniform(0.995, 1, 3060), rng), boundary_vectors]
    )
    monkeypatch.setattr(
        embedding_duplicates,
        "in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[0],
    )
    monkeypatch.setattr(
        Index, "nearest_lists", lambda index, vectors: np.zeros((len(vectors), 1), int)
    )
    assert (
        collect_duplicates(spark, vectors, SearchConfig(list_size=40, tile_rows=100))
        == brute_force_duplicates(vectors)
    ).all()
    assert tiled_dfs[0].count() < 7 * len(vectors)


def test_lookup_distances_match_decoded_vectors_and_probes_select_nearest_lists():
    vectors = make_vectors_with_duplicates(400, 10)
    index = Index.fit(
        l2_normalize(vectors), lists=64, code_width=4, threshold=0.95, recall=0.99
    )
    quantizer = Quantizer(index.fine)
    queries = vectors[:20]
    codes = quantizer.encode(vectors[:50])
    expected = np.square(quantizer.decode(codes, 10)[:, None] - queries).sum(axis=2)
    assert quantizer.distances(codes, queries) == pytest.approx(expected, abs=1e-5)
    for query, probes in zip(queries, index.nearest_lists(queries)):
        distances = np.linalg.norm(
            index.residuals(np.tile(query, (64, 1)), np.arange(64)), axis=1
        )
        assert (
            1 < len(probes) < 64
            and probes.tolist() == np.argsort(distances)[: len(probes)].tolist()
        )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [-1.0, -1.0]),
    ]
    rows += [
        (30, [1.0, 1.0, 0.0]),
        (31, [1.0, 1.0, 0.1]),
        (40, [2.0]),
        (None, None),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 0, 40, True),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_empty_input(spark):
    assert find_embedding_duplicates(table(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()
