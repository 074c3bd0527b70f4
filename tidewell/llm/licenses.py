"""Detect license notices anywhere in a text with MinHash LSH over sliding windows, verified by shingle containment.

Templates are grouped into *scales* by length. Each scale uses windows three strides wide and one stride apart, so any
passage of up to two strides falls entirely within one window. This gives a lower bound on the Jaccard similarity of a
template and a window that contains it, and each scale uses enough bands for such a pair to collide with high
probability. The index is broadcast, and the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from tidewell.llm.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
)
from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.license_templates import SHINGLE_WORDS, TEMPLATES, LicenseTemplate
from tidewell.llm.text import (
    PUNCTUATION_TRANSLATION,
    ngrams,
    apply_text_udf,
    split_words,
)

BAND_ROWS = 2
# Allow for inserted words making a notice up to this many times as long as its template.
WINDOW_SCALE_FACTOR = 1.25
# Limits on the size of the broadcast index.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<license: string, category: string, first_byte: long, end_byte: long, containment: double>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": "string",
        "category": "string",
        "first_byte": "int64",
        "end_byte": "int64",
        "containment": "double",
    }
)
_HASHES_PER_BATCH = 1 << 19


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Find passages that contain at least the fraction ``min_containment`` of a template's three-word shingles.

    Matching ignores case and punctuation. The false negative probability is at most ``max_miss_rate``. Among
    overlapping matches, the one with the most matched minus missing shingles is kept; ties go to the earlier template.

    Adds or replaces two columns: ``matches``, in text order with UTF-8 byte offsets, and ``licenses``, their sorted
    distinct license ids. Both are empty for null or empty text. Each row is scanned independently and in full,
    regardless of its length or id. Empty input gives empty output.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss_rate < 1):
        raise ValueError(
            "The containment and the probability of a miss must lie between 0 and 1"
        )
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            "The templates are too many for one scan; scan for a part of them at a time"
        )
    labels = [(template.license, template.category) for template in templates]
    index_bc = docs.sparkSession.sparkContext.broadcast(
        [
            vars(scale)
            for scale in _build_scales(templates, min_containment, max_miss_rate)
        ]
    )

    def scan(texts: list[bytes]) -> pa.Array:
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        shingles, bounds = ngrams(words.hashes, words.bounds, SHINGLE_WORDS)
        matches = [[] for _ in texts]
        for hit in _select_best_hits(
            hit
            for scale in index_bc.value
            for hit in _Scale(**scale).hits(shingles, bounds)
        ):
            word_offset = words.bounds[hit.text] - bounds[hit.text]
            span = words.byte_span(
                hit.text,
                hit.first + word_offset,
                hit.last + word_offset + SHINGLE_WORDS,
            )
            matches[hit.text].append(
                (*labels[hit.template], *span, hit.found / hit.size)
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    licenses = sort_array(array_distinct("matches.license"))
    return restore_columns(
        stash_columns(docs, matches=apply_text_udf(scan, _MATCHES_TYPE)),
        docs,
        "matches",
        licenses=licenses,
    )


def required_band_count(similarity: float, max_miss_rate: float) -> int:
    """Return the number of LSH bands that limits false negatives to ``max_miss_rate`` at this Jaccard similarity."""
    return math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


class _Hit(NamedTuple):
    """A match of ``found`` of a template's ``size`` shingles, from shingle index ``first`` to ``last`` inclusive."""

    first: int
    last: int
    text: int
    template: int
    found: int
    size: int


@dataclass(frozen=True)
class _Scale:
    """The LSH index for one window width. ``holders`` lists the template ids for each band hash in ``bands``."""

    stride: int
    sets: dict[int, np.ndarray]
    needed: dict[int, int]
    vocabulary: pd.Index
    salts: np.ndarray
    bands: pd.Index
    holders: list[list[int]]

    @classmethod
    def of(
        cls,
        stride: int,
        shingle_sets: dict[int, np.ndarray],
        min_containment: float,
        max_miss_rate: float,
    ) -> "_Scale":
        min_matches = {
            i: math.ceil(round(min_containment * len(shingles), 9))
            for i, shingles in shingle_sets.items()
        }
        min_jaccard = min(
            min_matches[i] / (3 * stride + len(shingles) - min_matches[i])
            for i, shingles in shingle_sets.items()
        )
        salts = mix64(
            np.arange(
                1, BAND_ROWS * required_band_count(min_jaccard, max_miss_rate) + 1
            )
        )
        buckets = defaultdict(list)
        for template_id, shingles in shingle_sets.items():
            for band in _hash_bands(shingles[None], salts)[0].tolist():
                buckets[band].append(template_id)
        vocabulary = pd.Index(distinct(np.concatenate(list(shingle_sets.values()))))
        return cls(
            stride,
            shingle_sets,
            min_matches,
            vocabulary,
            salts,
            pd.Index(list(buckets), np.uint64),
            list(buckets.values()),
        )

    def hits(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[_Hit]:
        """Look up candidate templates for each window by band hash and yield those that pass exact containment."""
        width = 3 * self.stride
        window_counts = -(-np.diff(bounds) // self.stride)
        text_indices = segment_ids(lengths_to_offsets(window_counts))
        starts = bounds[text_indices] + self.stride * concat_ranges(0, window_counts)
        ends = np.minimum(starts + width, bounds[text_indices + 1])
        # Skip windows with too few shingles in the combined template vocabulary, since they cannot match any template.
        known_cumsum = lengths_to_offsets(self.vocabulary.get_indexer(shingles) >= 0)
        candidates = np.flatnonzero(
            known_cumsum[ends] - known_cumsum[starts] >= min(self.needed.values())
        )
        batch_size = max(1, _HASHES_PER_BATCH // (width * len(self.salts)))
        for batch in (
            candidates[start : start + batch_size]
            for start in range(0, len(candidates), batch_size)
        ):
            shingle_indices = np.minimum(
                starts[batch, None] + np.arange(width), ends[batch, None] - 1
            )
            bands = _hash_bands(shingles[shingle_indices], self.salts)
            for window, bucket_ids in zip(
                batch, self.bands.get_indexer(bands.ravel()).reshape(bands.shape)
            ):
                start, window_shingles = (
                    int(starts[window]),
                    shingles[starts[window] : ends[window]],
                )
                for template_id in {
                    i
                    for bucket_id in bucket_ids[bucket_ids >= 0]
                    for i in self.holders[bucket_id]
                }:
                    template_set = self.sets[template_id]
                    matched = np.flatnonzero(
                        template_set[
                            np.searchsorted(template_set, window_shingles)
                            % len(template_set)
                        ]
                        == window_shingles
                    )
                    n_matched = len(set(window_shingles[matched].tolist()))
                    if n_matched >= self.needed[template_id]:
                        yield _Hit(
                            start + matched[0],
                            start + matched[-1],
                            text_indices[window],
                            template_id,
                            n_matched,
                            len(template_set),
                        )


def _build_scales(
    templates: Sequence[LicenseTemplate], min_containment: float, max_miss_rate: float
) -> list[_Scale]:
    words = split_words(
        [template.text.encode() for template in templates], PUNCTUATION_TRANSLATION
    )
    if (np.diff(words.bounds) < SHINGLE_WORDS).any():
        raise ValueError(f"A template needs {SHINGLE_WORDS} words at least")
    shingles, bounds = ngrams(words.hashes, words.bounds, SHINGLE_WORDS)
    by_stride = defaultdict(dict)
    for i in range(len(templates)):
        template_shingles = shingles[bounds[i] : bounds[i + 1]]
        by_stride[
            1
            << (
                math.ceil(WINDOW_SCALE_FACTOR * len(template_shingles) / 2) - 1
            ).bit_length()
        ][i] = distinct(template_shingles)
    return [
        _Scale.of(stride, shingle_sets, min_containment, max_miss_rate)
        for stride, shingle_sets in by_stride.items()
    ]


def _hash_bands(shingle_sets: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Compute each row's MinHash signature and return one hash per band."""
    signatures = mix64(shingle_sets[:, :, None] ^ salts).min(axis=1)
    return signatures.reshape(len(shingle_sets), -1, BAND_ROWS).sum(axis=2)


def _select_best_hits(hits: Iterable[_Hit]) -> list[_Hit]:
    """Greedily select the best non-overlapping hits and return them sorted by position."""
    selected, covered = [], set()
    for hit in sorted(
        hits,
        key=lambda hit: (
            hit.size - 2 * hit.found,
            hit.template,
            hit.last - hit.first,
            hit.first,
        ),
    ):
        if covered.isdisjoint(range(hit.first, hit.last + 1)):
            covered.update(range(hit.first, hit.last + 1))
            selected.append(hit)
    return sorted(selected)
