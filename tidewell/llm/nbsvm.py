"""Naive Bayes support vector machines (Wang and Manning, ACL 2012) on hashed n-grams.

Texts are represented by binary word and word-shape n-gram features. Each feature is scaled by its log-count ratio
between the two classes, and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., ICML
2008). Platt scaling, fitted on out-of-fold margins, converts margins to probabilities.
"""

import string
from collections.abc import Sequence

import numpy as np

from tidewell.llm.arrays import change_mask, distinct, mix64, segment_ids, segment_sums
from tidewell.llm.text import WordBatch, ngrams, split_words

FEATURE_BITS = 21
# A model is an array of feature weights followed by the intercept.
INTERCEPT = 1 << FEATURE_BITS

_MIN_TEXTS = 3
_FOLDS = 3
_TOLERANCE = 0.1
_MAX_EPOCHS = 100

# Character classes for word shapes: uppercase maps to "A", digits to "0", and lowercase and non-ASCII bytes to "a".
_LOOKS = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.int64)


def features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature ids as one flat array, with per-text offsets."""
    words = split_words(texts)
    keys = []
    for tokens, sizes in ((words.hashes, (1, 2)), (_word_shapes(words), (1, 2, 3))):
        for hashes, offsets in (ngrams(tokens, words.bounds, size) for size in sizes):
            keys.append(
                segment_ids(offsets) << FEATURE_BITS
                | hashes.view(np.int64) & (INTERCEPT - 1)
            )
    unique_keys = distinct(np.concatenate(keys))
    return unique_keys & (INTERCEPT - 1), np.searchsorted(
        unique_keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def fit(examples: Sequence[np.ndarray], labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a model that predicts the log odds of the positive class from a text's features.

    If either class has too few examples, return an intercept-only model of the smoothed class prior.
    """
    class_counts = np.bincount(labels, minlength=2)
    if class_counts.min() < _FOLDS:
        model = np.zeros(INTERCEPT + 1, np.float32)
        model[INTERCEPT] = np.log((class_counts[1] + 1) / (class_counts[0] + 1))
        return model
    # Drop rare features, reindex the rest densely, and add the intercept as a feature present in every text.
    doc_freq = np.zeros(INTERCEPT, np.int32)
    for example in examples:
        doc_freq[example] += 1
    feature_mask = np.append(doc_freq >= _MIN_TEXTS, True)
    dense_index = np.cumsum(feature_mask, dtype=np.int32) - 1
    rows = [
        np.append(dense_index[example[feature_mask[example]]], dense_index[INTERCEPT])
        for example in examples
    ]

    fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _FOLDS
    margins = np.zeros(len(rows))
    weights = np.zeros(feature_mask.sum())
    for fold in range(_FOLDS):
        train_idx, test_idx = np.flatnonzero(fold_ids != fold), np.flatnonzero(
            fold_ids == fold
        )
        fold_weights = fit_margins(
            [rows[i] for i in train_idx], labels[train_idx], len(weights), cost
        )
        margins[test_idx] = [fold_weights[rows[i]].sum() for i in test_idx]
        weights += fold_weights / _FOLDS
    slope, bias = _fit_platt_scaling(margins, labels)
    model = np.zeros(INTERCEPT + 1, np.float32)
    model[feature_mask] = slope * weights
    model[INTERCEPT] += bias
    return model


def fit_margins(
    rows: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Fit the SVM by dual coordinate descent and return its feature weights. The last feature is the intercept."""
    scale = log_count_ratios(rows, labels, n_features) ** 2
    scale[-1] = 1
    signs = np.where(labels, 1.0, -1.0).tolist()
    hessian_diag = [scale[row].sum() for row in rows]
    weights = np.zeros(n_features)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active_idx = all_idx = list(range(len(rows)))
    for _ in range(_MAX_EPOCHS):
        max_violation, updated_idx = 0.0, []
        for i in rng.permutation(active_idx).tolist():
            row, dual = rows[i], duals[i]
            gradient = signs[i] * weights[row].sum() - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0.0), cost)
            if duals[i] != dual:
                weights[row] += (duals[i] - dual) * signs[i] * scale[row]
                max_violation = max(max_violation, abs(gradient))
                updated_idx.append(i)
        if max_violation < _TOLERANCE and active_idx is all_idx:
            break
        # Shrinking: skip examples whose dual stays at a bound until the active set converges, then recheck them all.
        active_idx = updated_idx if max_violation >= _TOLERANCE else all_idx
    return weights


def log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive texts to its frequency in negative texts.

    Both frequencies are smoothed by adding 1 / (minority class size), so rare features favour neither class.
    """
    counts = np.zeros((2, n_features))
    class_counts = np.bincount(labels, minlength=2)[:, None]
    for row, label in zip(rows, labels.astype(int).tolist()):
        counts[label, row] += 1
    frequencies = counts / class_counts + 1 / class_counts.min()
    return np.log(frequencies[1] / frequencies[0])


def predict(
    model: np.ndarray, feature_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's positive-class probability, given the output of ``features``."""
    return _sigmoid(segment_sums(model[feature_ids], offsets) + model[INTERCEPT])


def _word_shapes(words: WordBatch) -> np.ndarray:
    """Hash each word's shape: its first and last two character classes, and flags for short and repeated words."""
    is_repeat = np.append(~change_mask(words.hashes), False)
    is_repeat[words.bounds] = False
    first, next_to_last, last = (
        _LOOKS[words.data[pos]]
        for pos in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    return mix64(
        first << 24
        | next_to_last << 16
        | last << 8
        | (words.ends - words.starts < 4) << 1
        | is_repeat[:-1]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and bias that map margins to log odds, by Newton's method on smoothed labels (Platt, 1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        ).sum()

    while True:
        scores = _sigmoid(design @ params)
        hessian = design.T * (scores * (1 - scores)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - scores))
        while loss(params + step) > loss(params):
            step /= 2
        if loss(params) - loss(params + step) < 1e-9:
            return params
        params += step
