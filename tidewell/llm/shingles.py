"""Word shingling, circulant MinHash LSH bands and exact overlap counts. This code runs on executors.

Circulant MinHash (Li and Li, "C-MinHash", ICML 2022) needs only two permutations for any signature length. The first
maps shingles to positions on a ring. The second ranks the positions and is circularly shifted by one for each signature
value, which is the set's minimum rank under that shift. All ranks of one shingle are therefore contiguous in memory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tidewell.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    distinct,
    mix64,
    segment_ids,
)
from tidewell.llm.text import ngrams, split_words

SKETCH_SCHEMA = "n_shingles long, set_low long, set_high long, bands array<long>"

_RING_BITS = 20
_SHINGLES_PER_BATCH = 256
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Each band has ``band_rows`` signature values. The number of bands is chosen so that a pair exactly at the Jaccard
    ``threshold`` has a false negative probability of at most ``miss``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 7
    miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and min(self.shingle_words, self.band_rows) >= 1
        ):
            raise ValueError(f"These settings are out of range: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = self.threshold**self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def reached(self, overlap, total_size):
        """Check the Jaccard threshold given two sets' overlap and summed sizes, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * overlap >= ratio.numerator * (total_size - overlap)

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and rank permutations, with the latter extended cyclically to cover a full signature."""
        rng = np.random.default_rng(self.seed)
        position_perm, rank_perm = (
            rng.permutation(1 << _RING_BITS).astype(np.uint32) for _ in range(2)
        )
        return position_perm, np.resize(
            rank_perm, len(rank_perm) + self.bands * self.band_rows - 1
        )


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``size``-word shingle hashes. A shorter, non-blank text has one shingle."""
    words = split_words(texts)
    hashes, offsets = ngrams(words.hashes, words.bounds, size)
    return [distinct(text_hashes) for text_hashes in np.split(hashes, offsets[1:-1])]


def minhash_signatures(
    sets: Sequence[np.ndarray], position_perm: np.ndarray, rank_perm: np.ndarray
) -> np.ndarray:
    """Compute MinHash signatures, one row per set."""
    shifted_ranks = sliding_window_view(
        rank_perm, len(rank_perm) - len(position_perm) + 1
    )
    signatures = np.full(
        (len(sets), shifted_ranks.shape[1]), len(position_perm), np.uint32
    )
    for signature, shingles in zip(signatures, sets):
        positions = position_perm[shingles.view(np.int64) & (len(position_perm) - 1)]
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                shifted_ranks[positions[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=signature,
            )
    return signatures


def sketch(
    texts: Sequence[bytes],
    similarity: SimilarityConfig,
    permutations: tuple[np.ndarray, np.ndarray],
) -> pa.Array:
    """Return a ``SKETCH_SCHEMA`` struct per text: shingle count, 128-bit set fingerprint and LSH band hashes."""
    sets = shingle_sets(texts, similarity.shingle_words)
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    low, high = (
        np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
        for hashes in (shingles, mix64(shingles))
    )
    signatures = minhash_signatures(sets, *permutations)
    salted_hashes = mix64(signatures + (np.arange(signatures.shape[1]) << 32))
    bands = salted_hashes.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    band_lists = pa.ListArray.from_arrays(
        similarity.bands * np.arange(len(sets) + 1), bands
    )
    fields = {
        "n_shingles": np.diff(offsets),
        "set_low": low,
        "set_high": high,
        "bands": band_lists,
    }
    return pa.record_batch(fields).to_struct_array()


def count_shared_shingles(
    sets: Sequence[np.ndarray], is_left: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count the shingles each left set shares with each right set. Pairs with the same label may be undercounted.

    Counts are products of binary incidence matrices, with a column for each shingle that occurs under multiple labels.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = segment_ids(
        lengths_to_offsets([len(shingle_set) for shingle_set in sets])
    )[order]
    is_first = change_mask(shingles[order])
    shingle_ids = np.cumsum(is_first) - 1
    is_cross_label = np.zeros(is_first.sum(), bool)
    is_cross_label[shingle_ids[change_mask(labels[set_ids]) & ~is_first]] = True
    mask = is_cross_label[shingle_ids]
    set_ids = set_ids[mask]
    col_ids = (np.cumsum(is_cross_label) - 1)[shingle_ids[mask]]
    n_cols = is_cross_label.sum()
    counts = np.zeros((is_left.sum(), (~is_left).sum()), np.int64)
    for start in range(0, n_cols, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(col_ids, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, n_cols - start)), np.float32
        )
        incidence[set_ids[batch], col_ids[batch] - start] = 1
        counts += (incidence[is_left] @ incidence[~is_left].T).astype(np.int64)
    return counts
