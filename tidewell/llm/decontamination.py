"""Detect and remove passages of training documents that also occur in benchmark items.

Texts are lowercased and tokenized on ASCII punctuation and whitespace. The benchmark items are indexed in a generalised
suffix automaton, which is broadcast. Scanning a document with it gives the longest match ending at each word. A match
is a leak if it has at least ``min_words`` words or covers at least the fraction ``min_coverage`` of its item. The
corpus is never shuffled.

A benchmark too large for one broadcast is split into shards of about ``part_bytes``. The corpus is then scanned once
per shard, with the same result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    col,
    concat,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tidewell.llm.arrays import distinct
from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.llm.suffix_automaton import SuffixAutomaton
from tidewell.llm.text import (
    PUNCTUATION_TRANSLATION,
    WordBatch,
    apply_text_udf,
    split_words,
)
from tidewell.session import materialize

_BYTES_PER_ITEM = 16
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_LEAKS_SCHEMA = (
    f"n_words long, longest_match long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_LEAKS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak detection thresholds and the benchmark shard size per automaton."""

    min_words: int = 10
    min_coverage: float = 1.0
    part_bytes: int = 2 << 20

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "A leak has one word or more, and covers more than none and at most all of an item"
            )

    def window(self, item_words: int) -> int:
        """Return the minimum match length that counts as a leak for an item of ``item_words`` words."""
        return min(self.min_words, math.ceil(round(self.min_coverage * item_words, 9)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Annotate each row with the leaks of ``benchmark`` (``item_id``, ``text``) found in its ``text``.

    Adds or replaces these columns: ``n_words``; ``spans``, the leaked ranges as zero-based, end-exclusive word indices
    and UTF-8 byte offsets; ``n_hit``, the number of words in those spans; ``item_ids``, the leaked item ids as sorted
    strings; and ``longest_match``, the word count of the longest leak from a single item, or 0.

    Null and empty texts have no words, and such items match nothing. Items with a null id are matched but not listed,
    and duplicate ids are listed once. Each row is scanned independently and in full, regardless of its length or id.
    Empty input gives empty output, and an empty benchmark gives no leaks.
    """
    annotated = _with_leak_columns(
        stash_columns(docs, text="text"), _broadcast_indexes(benchmark, config)
    )
    return restore_columns(
        annotated,
        docs,
        "text",
        "n_words",
        "n_hit",
        "longest_match",
        "item_ids",
        "spans",
    )


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    max_leak_ratio: float = 0.5,
) -> DataFrame:
    """Return ``docs`` with the spans reported by ``find_leaks`` removed from ``text``.

    A document is dropped if its fraction of leaked words exceeds ``max_leak_ratio``, or if removing a span creates a
    new leak. Rows without leaks, including those with null or empty text, and all other columns are unchanged.
    """
    indexes = _broadcast_indexes(benchmark, config)
    n_hit = col("n_hit")
    annotated = _with_leak_columns(stash_columns(docs, text="text"), indexes).where(
        n_hit <= max_leak_ratio * col("n_words")
    )
    # Materialize the few cleaned texts: rescanning them in the same stage would double each executor's Python workers.
    cleaned = materialize(
        annotated.where(n_hit > 0).withColumn("text", _remove_spans())
    )
    return restore_columns(
        annotated.unionByName(_with_leak_columns(cleaned, indexes)).where(n_hit == 0),
        docs,
        "text",
    )


def _broadcast_indexes(
    benchmark: DataFrame, config: DecontaminationConfig
) -> list[Broadcast]:
    """Hash-partition the benchmark into shards of about ``part_bytes`` and broadcast one index per shard."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string").cast("binary")
    )
    items = items.toDF("item_id", "text").where(length("text") > 0).distinct()
    total_bytes = items.agg(F.sum(length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    n_shards = math.ceil(total_bytes / config.part_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    sc = benchmark.sparkSession.sparkContext
    return [
        sc.broadcast(_index(items.where(shard_id == i).collect(), config))
        for i in range(n_shards)
    ]


def _index(items: Sequence[Row], config: DecontaminationConfig) -> dict:
    """Build a suffix automaton over the items' integer-encoded words, plus lookups to skip text that cannot match."""
    words = split_words([bytes(item.text) for item in items], PUNCTUATION_TRANSLATION)
    symbols, vocabulary = pd.factorize(words.hashes)
    word_counts = np.diff(words.bounds)
    windows = [config.window(count) for count in word_counts.tolist()]
    sequences = [
        sequence.tolist() for sequence in np.split(symbols, words.bounds[1:-1])
    ]
    # The extra trailing entry is for out-of-vocabulary words, whose symbol is -1.
    shortest_window = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
    np.minimum.at(
        shortest_window, symbols, np.repeat(np.array(windows, np.int64), word_counts)
    )
    return {
        "item_ids": [item.item_id for item in items],
        "vocabulary": pd.Index(vocabulary),
        "pairs": pd.Index(distinct(symbols[:-1] << 32 | symbols[1:])),
        "shortest_window": shortest_window,
        "automaton": vars(SuffixAutomaton.of(sequences, windows)),
    }


def _with_leak_columns(df: DataFrame, indexes: Sequence[Broadcast]) -> DataFrame:
    """Scan ``text`` against each index and add the columns described in ``find_leaks``."""

    def scan(index: Broadcast) -> Column:
        return apply_text_udf(
            lambda texts: _scan_texts(texts, index.value), _LEAKS_SCHEMA
        )

    leaks = col("found")
    df = df.withColumn("found", scan(indexes[0])).withColumns(
        {name: leaks[name] for name in _LEAKS_ARROW_TYPE.names}
    )
    for index in indexes[1:]:
        merged_columns = {
            "longest_match": greatest("longest_match", leaks["longest_match"]),
            "item_ids": sort_array(array_union("item_ids", leaks["item_ids"])),
            "spans": _merge_spans(concat("spans", leaks["spans"])),
        }
        # Materialize between scans so that executors hold only one automaton in memory at a time.
        df = (
            materialize(df.drop("found"))
            .withColumn("found", scan(index))
            .withColumns(merged_columns)
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return df.withColumn("n_hit", n_hit).drop("found")


def _scan_texts(texts: list[bytes], index: dict) -> pa.Array:
    """Scan a batch of texts with one automaton and return a leak summary for each text."""
    automaton = SuffixAutomaton(**index["automaton"])
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    longest_match = [0] * len(texts)
    windows = [set() for _ in texts]
    spans = [[] for _ in texts]
    for text_idx, start, symbols in _candidate_segments(words, index):
        text_spans = spans[text_idx]
        for end, match_length, state, size in automaton.scan(symbols):
            longest_match[text_idx] = max(longest_match[text_idx], match_length)
            windows[text_idx].add((state, size))
            first = start + end - size
            while text_spans and text_spans[-1][1] >= first:
                first = min(first, text_spans.pop()[0])
            text_spans.append((first, start + end))

    def build_result(text_idx: int, n_words: int) -> tuple:
        item_ids = {
            index["item_ids"][i]
            for state, size in windows[text_idx]
            for i in automaton.windows[state][size]
        }
        base = int(words.bounds[text_idx])
        offsets = [
            (first - base, end - base, *words.byte_span(text_idx, first, end))
            for first, end in spans[text_idx]
        ]
        return n_words, longest_match[text_idx], sorted(item_ids - {None}), offsets

    return pa.array(
        [build_result(*entry) for entry in enumerate(np.diff(words.bounds).tolist())],
        _LEAKS_ARROW_TYPE,
    )


def _candidate_segments(
    words: WordBatch, index: dict
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield the text index, start word index and symbols of each segment long enough to contain a leak.

    Segments are split at bigrams that occur in no benchmark item, since no match can span them.
    """
    symbols = index["vocabulary"].get_indexer(words.hashes)
    bigram_ends = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0)) + 1
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[bigram_ends] = (
        index["pairs"].get_indexer(
            symbols[bigram_ends - 1] << 32 | symbols[bigram_ends]
        )
        < 0
    )
    is_boundary[words.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    candidates = np.flatnonzero(
        np.minimum.reduceat(index["shortest_window"][symbols], bounds[:-1])
        <= np.diff(bounds)
    )
    text_indices = np.searchsorted(words.bounds, bounds[candidates], "right") - 1
    for text_idx, start, end in zip(
        text_indices.tolist(),
        bounds[candidates].tolist(),
        bounds[candidates + 1].tolist(),
    ):
        yield text_idx, start, symbols[start:end].tolist()


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last
        for field in ("end_word", "end_byte"):
            extended = extended.withField(field, greatest(last[field], span[field]))
        merged = array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return when(span["first_word"] <= last["end_word"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), merge_or_append)


def _remove_spans() -> Column:
    """Return ``text`` with ``spans`` removed. Surrounding separators are kept, so adjacent words do not merge."""
    data = col("text").cast("binary")
    spans = col("spans")
    starts = array_prepend(spans["end_byte"], 0)
    ends = array_append(spans["first_byte"], length(data))
    return array_join(
        zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        ),
        "",
    )
