"""Vectorised word splitting and n-gram extraction for batches of texts, as arrays of 64-bit hashes.

Texts are processed as UTF-8 bytes, and only A to Z are lower-cased. Null texts are treated as empty.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count

from tidewell.llm.arrays import lengths_to_offsets, change_mask, mix64, concat_ranges

# Tasks process texts in chunks of about this size, which keeps their arrays small enough for the CPU cache.
CHUNK_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: str) -> bytes:
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Words are split either on ASCII whitespace or on every non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = _make_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts as flat arrays. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.

    Word ``starts`` and ``ends`` and text ``origins`` are byte offsets into ``data``, the concatenated original bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    def byte_span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the byte range of words ``[start_word, end_word)``, relative to the start of their text."""
        return int(self.starts[start_word] - self.origins[text_index]), int(
            self.ends[end_word - 1] - self.origins[text_index]
        )


def split_words(
    texts: Sequence[bytes], translation_table: bytes = WHITESPACE_TRANSLATION
) -> WordBatch:
    """Split texts into lower-cased words."""
    joined = b" ".join([b"", *texts, b" " * 8])
    normalized = np.frombuffer(joined.translate(translation_table), np.uint8)
    in_word = normalized != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    hashes = _hash_slices(normalized, starts, ends - starts)
    return WordBatch(
        hashes,
        np.searchsorted(starts, text_offsets),
        np.frombuffer(joined, np.uint8),
        starts,
        ends,
        text_offsets,
    )


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text offsets. A text with 1 to ``size`` words yields a single n-gram."""
    word_counts = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], size - 1), 0)
    rolling_hashes = padded.copy()
    for step in range(1, size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes[:-step] += padded[step:]
    ngram_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return mix64(
        rolling_hashes[
            concat_ranges(
                offsets[:-1] + (size - 1) * np.arange(len(word_counts)), ngram_counts
            )
        ]
    ), lengths_to_offsets(ngram_counts)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset in ``data``, as little-endian integers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def pieces(
    texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield a binary column in chunks of about ``size`` bytes, each a list of whole texts."""
    texts = texts.fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 64)[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(change_mask(offsets // size)), len(texts)]
    ):
        yield texts[start:end].to_pylist()


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in pieces(texts)])

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text_bytes(text))


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary for transfer to Python workers.

    By default Spark sends thousands of texts per batch, and both the JVM and the worker retain that memory. This
    therefore sets the session's Arrow batch size limit to ``BATCH_BYTES``, unless one is already configured.
    """
    conf = SparkSession.active().conf
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit_key, None) is None:
        conf.set(limit_key, BATCH_BYTES)
    return (col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace. Runs in the JVM."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of any length, eight bytes at a time."""
    uint64_view = sliding_uint64_view(data)
    hashes = (
        mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[starts[slice_indices] + block_offsets]
        & _BYTE_MASKS[np.minimum(lengths[slice_indices] - block_offsets, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        mix64(blocks ^ mix64(block_offsets)),
        lengths_to_offsets(extra_block_counts)[:-1],
    )
    return mix64(hashes)
