import random

import numpy as np
import pytest

from tests.llm.corpus import documents, sorted_rows, random_text, table
from tidewell.llm import classifier, nbsvm
from tidewell.llm.classifier import fit_classifiers, with_scores

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_texts(count):
    """Yield (text, label) pairs with almost no vocabulary overlap. Every third text is corrupted and labelled 0."""
    corruptions = [
        lambda word: f"{word} {word} {word}",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ]
    for i in range(count):
        words = random_text(
            i, random.Random(i).randrange(10, 200), vocabulary=10**6
        ).split()
        yield (
            (" ".join(words), 1)
            if i % 3
            else (" ".join(map(corruptions[i // 3 % 3], words)), 0)
        )


def test_classifies_held_out_texts(spark):
    texts, true_labels = zip(*make_labelled_texts(300))
    docs = documents(spark, texts)
    models = fit_classifiers(
        docs, table(spark, list(enumerate(true_labels))[:200], LABELS_SCHEMA)
    )
    scored = with_scores(docs.filter("doc_id >= 200"), models).collect()
    assert all(abs(row.quality_score - true_labels[row.doc_id]) < 0.3 for row in scored)


def test_sampling_respects_limits_and_is_independent_of_row_order(spark):
    docs = documents(
        spark, [f"{'good' if i % 2 else 'junk'} {i:05d}" for i in range(2000)]
    )
    labels = table(spark, [(i, i % 2) for i in range(2000)], LABELS_SCHEMA)
    model, repartitioned_model = (
        fit_classifiers(df, labels, sample_rows=50)["quality"]
        for df in (docs, docs.repartition(7))
    )
    assert model.any() and (model == repartitioned_model).all()
    assert [
        classifier._sample_labelled_texts(docs, labels, *limits).count()
        for limits in ((50, 10_000), (50, 305))
    ] == [50, 30]


def test_dual_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "_TOLERANCE", 1e-6)
    monkeypatch.setattr(nbsvm, "_MAX_EPOCHS", 100_000)
    rng = np.random.default_rng(0)
    is_positive = rng.random(80) < 0.5
    features = np.column_stack(
        [
            rng.random((80, 6)) < np.where(is_positive[:, None], 0.6, 0.3),
            np.ones(80, bool),
        ]
    )
    feature_indices = [np.flatnonzero(row) for row in features]
    scale = np.append(nbsvm.log_count_ratios(feature_indices, is_positive, 7)[:-1], 1)

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(
                1 - np.where(is_positive, 1, -1) * (features * scale @ weights), 0
            ).sum()
        )

    fitted_weights = (
        nbsvm.fit_margins(feature_indices, is_positive, 7, cost=1.0) / scale
    )
    assert all(
        objective(fitted_weights) < objective(fitted_weights + delta) + 1e-4
        for delta in rng.normal(0, 0.02, (500, 7))
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, None),
        (5, 1),
        (6, 1),
        (7, 0),
        (7, 1),
        (-8, 1),
        (-8, 1),
        (None, 1),
        (99, 0),
    ]
    scored = with_scores(
        odd_docs, fit_classifiers(odd_docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert sorted_rows(scored.drop("quality_score")) == sorted_rows(
        odd_docs.drop("quality_score")
    )
    scores = dict(scored.select("doc_id", "quality_score").collect())
    assert 0 <= scores[1] == scores[2] == scores[3] <= scores[6] <= 1


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_class_prior_with_too_few_labels(spark, no_docs, labels, score):
    docs = documents(spark, ["a", "b", None])
    labels = table(spark, labels, LABELS_SCHEMA)
    scored = with_scores(docs, fit_classifiers(docs, labels))
    assert [row.quality_score for row in scored.collect()] == pytest.approx([score] * 3)
    assert with_scores(no_docs, fit_classifiers(no_docs, labels)).isEmpty()
