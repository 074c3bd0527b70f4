import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    sorted_rows,
    random_text,
    spaced_words,
    table,
    with_conflicting_columns,
)
from tidewell.llm import near_duplicates
from tidewell.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tidewell.llm.shingles import SimilarityConfig, shingle_sets, minhash_signatures


def shingles(text):
    words = spaced_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicates(texts, threshold_percent):
    sets, components = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component_id == high else component_id
                for component_id in components
            ]
    return [
        (doc_id, len(sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(components)
    ]


def make_near_duplicate_texts():
    """Generate copies on both sides of the threshold, a long chain, two nearby clusters, and texts sharing only a passage."""
    base = random_text("base", 200)
    chain = random_text("chain", 600).split()
    passage = random_text("passage", 150)
    variant = mutate_text(base, "cousin", 6)
    texts = [
        base,
        base.upper(),
        base.replace(" ", "\n"),
        "two words",
        "Two  words",
        "two",
        "",
        "",
        None,
    ]
    texts += [mutate_text(base, seed, 1 + seed % 6) for seed in range(80)]
    texts += [mutate_text(variant, seed, 1) for seed in range(100, 130)]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 400, 12)]
    texts += [f"{passage} {random_text(seed, 8 + seed)}" for seed in range(60)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, tile_texts", [(80, 256), (85, 6)])
def test_components_match_brute_force(spark, percent, tile_texts):
    texts = make_near_duplicate_texts()
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(percent / 100), tile_texts
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_duplicates(
        texts, percent
    )


def test_threshold_is_inclusive_with_broadcasts_disabled(spark, no_broadcasts):
    first = random_text(1, 104).split()
    second = random_text(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:89], second, second[:88])] + [
        random_text(3, 20)
    ] * 100
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85)
    ).orderBy("doc_id")
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3] + [4] * 100


def test_dense_clusters_need_few_comparisons_per_text(spark, monkeypatch):
    """With one text on each side of a tile, every two tile rows make one comparison."""
    base = random_text("base", 200)
    passage = random_text("passage", 150)
    row_counts = []
    original_compare = near_duplicates._compared

    def count_and_compare(df, *args):
        row_counts.append(df.count())
        return original_compare(df, *args)

    monkeypatch.setattr(near_duplicates, "_compared", count_and_compare)
    variant = mutate_text(base, "cousin", 6)
    texts = [mutate_text(base, seed, 2) for seed in range(400)] + [
        base,
        mutate_text(base, "stray", 5),
    ]
    texts += [mutate_text(variant, -seed, 2) for seed in range(300)] + [
        variant,
        mutate_text(variant, "other stray", 5),
    ]
    texts += [f"{passage} {random_text(seed, 25)}" for seed in range(400)]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85), tile_texts=1
    )
    assert result_df.filter("kept").count() == 404
    assert sum(row_counts) / 2 < 10 * len(texts)


def test_single_boundary_text_merges_large_and_small_clusters(spark):
    """Each form has two versions with similarity 0.843, bridged by one text (0.99 to the first, 0.852 to the second)."""
    texts = []
    for form in range(6):
        words = random_text(f"form {form}", 221).split()
        texts += [" ".join([f"first{copy}", *words[1:204]]) for copy in range(30)]
        texts += [" ".join([*words[17:220], f"second{copy}"]) for copy in range(15)]
        texts.append(" ".join(words[1:205]))
    expected = brute_force_duplicates(texts, 85)
    assert sum(kept for *_, kept in expected) == 6
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85), tile_texts=2
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_minhash_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    initial_permutation, ranks = SimilarityConfig().permutations()
    texts = [random_text(0, 700), mutate_text(random_text(0, 700), 0, 50)]
    sets = shingle_sets([text.encode() for text in texts], 5)
    signature_a, signature_b = minhash_signatures(sets, initial_permutation, ranks)
    positions = initial_permutation[sets[0] % np.uint64(len(initial_permutation))]
    assert [
        np.roll(ranks[: len(initial_permutation)], -shift)[positions].min()
        for shift in (0, 1, 99)
    ] == signature_a[[0, 1, 99]].tolist()
    a, b = map(shingles, texts)
    assert (signature_a == signature_b).mean() == pytest.approx(
        len(a & b) / len(a | b), abs=0.08
    )


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, len(shingles(text)), doc_id, True)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted_rows(find_near_duplicates(odd_docs)) == sorted_rows(expected)


def test_drop_removes_near_duplicates_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *EDGE_CASE_ROWS,
                (9, mutate_text(EDGE_CASE_ROWS[5][1], 0, 1000), "c"),
                (10, "ONE", "c"),
            ],
        )
    )
    assert sorted_rows(drop_near_duplicates(docs)) == sorted_rows(
        with_conflicting_columns(table(spark, set(EDGE_CASE_ROWS)))
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
