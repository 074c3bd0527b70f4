"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted on a whole corpus.

A byte is encoded as eight binary decisions. Each of the 255 possible bit *prefixes* within a byte has its own context
tree: the root has an empty context, and each level conditions on one more preceding byte. A node mixes its own
Krichevsky-Trofimov (KT) estimate with its children's prediction, using equal prior weights. The weighted probabilities
depend only on counts, so no sequential pass over the corpus is needed.

A *gram* is a byte and its preceding context, packed into an integer with the oldest byte least significant. The subtree
below the last two bytes of a context is independent of the rest, so subtrees are weighted in parallel across tasks.
Their size is bounded by the alphabet rather than the corpus. Only the top two levels, at most 65,536 nodes, are
computed on the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from tidewell.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    concat_ranges,
    rebatch_by_key,
)
from tidewell.llm.key_counts import KeyTable, count_keys
from tidewell.llm.text import sliding_uint64_view
from tidewell.session import materialize

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text symbol.
PADDING_BYTE = b"\xff"

_TOP_NODES = 1 << 16
_SUM_COLUMNS = ["zeros", "ones", "children"]


def byte_grams(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram for each byte and end-of-text symbol of the lowercased texts, and the per-text offsets."""
    data = np.frombuffer(
        (PADDING_BYTE * depth).join([b"", *texts, PADDING_BYTE * 8]).lower(), np.uint8
    )
    lengths = np.array([len(text) for text in texts])
    starts = lengths_to_offsets(lengths + depth)
    grams = sliding_uint64_view(data)[: starts[-1]] & np.uint64(
        (1 << 8 * (depth + 1)) - 1
    )
    padding_idx = concat_ranges(
        starts[:-1] + lengths + 1, np.full(len(texts), depth - 1)
    )
    return np.delete(grams, padding_idx).view(np.int64), lengths_to_offsets(lengths + 1)


def fit_context_tree(texts: DataFrame, depth: int) -> KeyTable:
    """Compute each gram's log10 probability in ``text``, fitted on ``learn`` rows with ``depth`` bytes of context."""
    if not 2 <= depth <= 6:
        raise ValueError("The depth must be from 2 to 6 bytes")
    extract_keys = partial(byte_grams, depth=depth)
    subtree = shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    grams = count_keys(texts, extract_keys).withColumn("subtree", subtree)
    grams = grams.repartition("subtree").sortWithinPartitions("subtree")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "subtree"):
            for bit_pos in range(8):
                level = _weight_subtrees(table, depth, bit_pos)[0].parents()[0]
                yield pa.record_batch(
                    [level.nodes, *level.counts, level.log_children],
                    ["node", *_SUM_COLUMNS],
                )

    partial_sums = grams.mapInArrow(
        compute_partial_sums, "node long, zeros double, ones double, children double"
    )
    top_levels = texts.sparkSession.sparkContext.broadcast(
        _weight_top_levels(partial_sums.groupBy("node").sum(*_SUM_COLUMNS).toArrow())
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_prob, subtree_weight = top_levels.value
        for table in rebatch_by_key(batches, "subtree"):
            log_probs = np.zeros(len(table))
            for level, node_idx, bits, subtree_prob in (
                _weight_subtrees(table, depth, bit_pos) for bit_pos in range(8)
            ):
                node = level.nodes[node_idx] >> 8
                log_probs += np.log10(
                    top_prob[bits, node] + subtree_weight[node] * subtree_prob
                )
            yield from table.drop_columns("subtree").append_column(
                "value", [log_probs]
            ).to_batches()

    return KeyTable(
        extract_keys,
        materialize(
            grams.mapInArrow(predict, "key long, uses long, count long, value double")
        ),
    )


@dataclass(frozen=True)
class _Level:
    """Sorted nodes at one tree depth, each encoded as prefix then context, so dropping the low byte gives the parent.

    ``counts`` has a row for zeros and one for ones. ``log_children`` is the log of the product of the weighted
    probabilities of a node's children, or of its own estimate if it is a leaf.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_estimate: np.ndarray
    log_children: np.ndarray

    def parents(self) -> tuple["_Level", np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        is_first_child = change_mask(self.nodes >> 8)
        starts = np.flatnonzero(is_first_child)
        counts = np.add.reduceat(self.counts, starts, axis=1)
        log_weighted = np.logaddexp(self.log_estimate, self.log_children) - math.log(2)
        level = _Level(
            self.nodes[starts] >> 8,
            counts,
            _log_kt_estimate(counts),
            np.add.reduceat(log_weighted, starts),
        )
        return level, np.cumsum(is_first_child) - 1

    def predict(
        self,
        node_idx: np.ndarray,
        bits: np.ndarray,
        child_prob: np.ndarray | float | None,
    ) -> np.ndarray:
        """Return the probability of ``bits``, mixing each node's KT estimate and ``child_prob`` by posterior weight."""
        kt_prob = ((self.counts + 0.5) / (self.counts.sum(axis=0) + 1))[bits, node_idx]
        if child_prob is None:
            return kt_prob
        posterior = np.exp(-np.logaddexp(0, self.log_children - self.log_estimate))[
            node_idx
        ]
        return posterior * kt_prob + (1 - posterior) * child_prob


def _weight_subtrees(
    grams: pa.Table, depth: int, bit_pos: int
) -> tuple[_Level, np.ndarray, np.ndarray, np.ndarray]:
    """Weight complete subtrees for ``bit_pos``. Returns the roots and each gram's root index, bit and probability."""
    keys = grams["key"].to_numpy()
    count = grams["count"].to_numpy()
    byte, context = np.divmod(keys, 1 << 8 * depth)
    # A leading 1 bit distinguishes prefixes of different lengths.
    prefix, bits = np.divmod((256 + byte) >> bit_pos, 2)
    nodes, node_idx = np.unique((prefix << 8 * depth) + context, return_inverse=True)
    counts = np.bincount(bits * len(nodes) + node_idx, count, 2 * len(nodes)).reshape(
        2, -1
    )
    log_estimate = _log_kt_estimate(counts)
    level = _Level(nodes, counts, log_estimate, log_estimate)
    probability = level.predict(node_idx, bits, None)
    for _ in range(depth - 2):
        level, parent_idx = level.parents()
        node_idx = parent_idx[node_idx]
        probability = level.predict(node_idx, bits, probability)
    return level, node_idx, bits, probability


def _weight_top_levels(node_sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return, per depth-1 node, the probability it and its root contribute to each bit, and the subtree weight."""
    node, *sums = (column.to_numpy() for column in node_sums.columns)
    nodes = np.arange(_TOP_NODES)
    totals = np.zeros((3, _TOP_NODES))
    totals[:, node] = sums
    level = _Level(nodes, totals[:2], _log_kt_estimate(totals[:2]), totals[2])
    roots, root_idx = level.parents()
    bits = np.array([[0], [1]])
    min_prob, max_prob = (
        roots.predict(root_idx, bits, level.predict(nodes, bits, child_prob))
        for child_prob in (0.0, 1.0)
    )
    return min_prob, max_prob[0] - min_prob[0]


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques.tolist()])[codes]
