import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    lower_ascii,
    random_text,
    spaced_words,
)
from tidewell.llm import key_counts
from tidewell.llm.language_scores import score_language


def bit_contexts(text, depth):
    """Yield (preceding bits of the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def reference_context_tree(train_texts, depth):
    """Build a context tree weighting (CTW) scorer using exact fractions.

    A bit's probability is the ratio of the tree's weighted probabilities with and without that bit counted.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        observation for text in train_texts for observation in bit_contexts(text, depth)
    ):
        for level in range(depth + 1):
            counts[prefix, context[:level]][bit] += 1
            children[prefix, context[:level]].add(context[: level + 1])

    @cache
    def weighted_probability(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == bit_value)
            for bit_value, count in enumerate(counts[prefix, node])
        )
        numerator = math.prod(range(1, 2 * zeros, 2)) * math.prod(range(1, 2 * ones, 2))
        kt_estimate = Fraction(
            numerator, 2 ** (zeros + ones) * math.factorial(zeros + ones)
        )
        if len(node) == depth:
            return kt_estimate
        path = set() if context is None else {context[: len(node) + 1]}
        off_path_probs = [
            weighted_probability(prefix, child)
            for child in children[prefix, node] - path
        ]
        return (
            kt_estimate
            + math.prod(
                off_path_probs
                + [weighted_probability(prefix, child, context, bit) for child in path]
            )
        ) / 2

    def score(text):
        bit_probs = (
            weighted_probability(prefix, b"", *rest) / weighted_probability(prefix, b"")
            for prefix, *rest in bit_contexts(text, depth)
        )
        return sum(map(math.log10, bit_probs))

    return score


def reference_unigram_scores(train_texts, text):
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*spaced_words(train_text), None]
    )
    tokens = [*spaced_words(text), None]
    total = counts.total()
    base_score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, base_score


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 0), (4, 20), (6, 10_000)])
def test_scores_match_reference_implementation(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(key_counts, "_KEYS_PER_TASK", 30)
    train_texts = [
        "The cat sat on the mat.",
        "the cat ate",
        "abababababab abab",
        "",
        None,
        "Été à l'eau",
    ]
    texts = [*train_texts, "THE MAT sat", "zq\x00\U0001f30a", "ababab", ""]
    scored_df = score_language(
        documents(spark, texts), col("doc_id") < len(train_texts), depth, broadcast_keys
    )
    score = reference_context_tree(train_texts, depth)
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        assert row[2:7] == pytest.approx(
            (*reference_unigram_scores(train_texts, text), score(text)), rel=1e-9
        )


def test_unseen_prose_has_fewer_bits_per_byte_than_noise(spark):
    texts = [
        random_text("unseen", 200, 50),
        "qz#7 Kp@x 0vj~ " * 20,
        *(random_text(seed, 200, 50) for seed in range(50)),
    ]
    prose, noise = (
        score_language(documents(spark, texts), col("doc_id") > 1)
        .orderBy("doc_id")
        .take(2)
    )
    assert prose.bits_per_byte < 2 and noise.bits_per_byte > 8


def test_edge_case_rows(odd_docs):
    scored_rows = score_language(odd_docs, col("doc_id") < 7).collect()
    train_texts = [
        text for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None and doc_id < 7
    ]
    expected = [
        (doc_id, *reference_unigram_scores(train_texts, text)[:3])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted_rows((row.doc_id, *row[2:5]) for row in scored_rows) == sorted_rows(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_training_set_and_empty_input(spark, no_docs):
    row = score_language(documents(spark, ["some text"]), lit(False)).first()
    assert (row.bits_per_byte, row.base_score, row.train_tokens) == (
        pytest.approx(8),
        0,
        0,
    )
    assert score_language(no_docs, lit(True)).isEmpty()
