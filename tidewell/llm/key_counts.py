"""Count the integer keys extracted from texts, and sum lookup table values over each text's keys.

Both language models use such tables, keyed by words or byte n-grams. A table grows with the corpus, so only a bounded
number of its most frequent keys is broadcast. The remaining keys are rare, so they can be joined without skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from tidewell.llm.arrays import change_mask, segment_sums
from tidewell.llm.text import apply_text_udf, pieces, text_bytes
from tidewell.session import materialize

# Maps a batch of texts to a flat array of keys and the offsets that delimit each text's keys.
KeyExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]

BROADCAST_KEYS = 1 << 20

_KEYS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class KeyTable:
    """A lookup table with the ``count_keys`` columns and a ``value`` for each ``key`` that ``keys_of`` extracts."""

    keys_of: KeyExtractor
    rows: DataFrame


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count the occurrences of each ``key`` in ``text``: ``uses`` over all rows, ``count`` where ``learn`` is true."""

    def merge_counts(partials: list[np.ndarray]) -> np.ndarray:
        entries = np.concatenate(partials, axis=1)
        entries = entries[:, np.argsort(entries[0], kind="stable")]
        starts = np.flatnonzero(change_mask(entries[0]))
        return np.vstack(
            [entries[0, starts], np.add.reduceat(entries[1:], starts, axis=1)]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            for is_train in (False, True):
                for chunk in pieces(
                    batch["text"].filter(
                        batch["learn"].to_numpy(zero_copy_only=False) == is_train
                    )
                ):
                    keys, frequencies = np.unique(
                        extract_keys(chunk)[0], return_counts=True
                    )
                    partials.append(
                        np.stack([keys, frequencies, frequencies * is_train])
                    )
                    if sum(counts.shape[1] for counts in partials) > _KEYS_PER_TASK:
                        partials = [merge_counts(partials)]
                        if partials[0].shape[1] > _KEYS_PER_TASK // 2:
                            yield pa.record_batch(
                                list(partials.pop()), ["key", "uses", "count"]
                            )
        if partials:
            yield pa.record_batch(
                list(merge_counts(partials)), ["key", "uses", "count"]
            )

    binary_texts = texts.select(text_bytes().alias("text"), "learn")
    partial_counts = binary_texts.mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return materialize(
        partial_counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def sum_over_keys(
    texts: DataFrame, max_broadcast_keys: int = BROADCAST_KEYS, **tables: KeyTable
) -> DataFrame:
    """Replace ``text`` with three aggregate columns per table. Each table must have been built from these texts.

    ``<name>_keys`` is the number of keys in the text, ``<name>_known`` is the number with a nonzero ``count``, and
    ``<name>_sum`` is the sum of all their values. ``max_broadcast_keys`` affects only performance, not the result.
    """
    passthrough = [name for name in texts.columns if name != "text"]
    thresholds = {
        name: _min_broadcast_frequency(table.rows, max_broadcast_keys)
        for name, table in tables.items()
    }
    partial_sums = [
        _broadcast_sums(table, thresholds[name]).alias(name)
        for name, table in tables.items()
    ]
    df = materialize(
        texts.select(*passthrough, *partial_sums).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    def join_rare_keys(name: str, table: KeyTable) -> DataFrame:
        rare_keys = df.select("row", explode(f"{name}.rare").alias("key"))
        joined = rare_keys.join(
            table.rows.where(col("uses") < thresholds[name]).hint("merge"), "key"
        )
        is_known = (col("count") > 0).cast("long")
        return joined.select(
            "row", is_known.alias(f"{name}_known"), col("value").alias(f"{name}_sum")
        )

    rare_values = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        starmap(join_rare_keys, tables.items()),
    )
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in rare_values.columns[1:])
    )
    totals = (
        (col(name)[field] + coalesce(f"{name}_{field}", lit(0))).alias(
            f"{name}_{field}"
        )
        for name in tables
        for field in ("known", "sum")
    )
    key_counts = (col(name)["keys"].alias(f"{name}_keys") for name in tables)
    frequent_sums = df.withColumns(
        {name: col(name).dropFields("rare") for name in tables}
    )
    return frequent_sums.join(rare_sums.hint("merge"), "row", "left").select(
        *passthrough, *key_counts, *totals
    )


def _min_broadcast_frequency(table: DataFrame, most: int) -> int:
    """Return the smallest power of two such that no more than ``most`` keys occur at least that often."""
    histogram = table.groupBy(length(F.bin("uses")).alias("bits")).count().collect()
    for bits, n_keys in sorted(histogram, reverse=True):
        most -= n_keys
        if most < 0:
            return 1 << bits
    return 1


def _broadcast_sums(table: KeyTable, min_frequency: int) -> Column:
    """Sum over each text's keys with at least ``min_frequency`` uses via a broadcast lookup, and list its other keys."""
    frequent = (
        table.rows.where(col("uses") >= min_frequency)
        .select("key", "value", col("count") > 0)
        .toArrow()
    )
    keys, values, is_known = (column.to_numpy() for column in frequent.columns)
    # The extra trailing entries are for rare keys, whose lookup position is -1.
    arrays = pd.Index(keys), np.append(values, 0), np.append(is_known, False)
    lookup_bc = table.rows.sparkSession.sparkContext.broadcast(arrays)
    extract_keys = table.keys_of

    def sum_batch(texts: list[bytes]) -> pa.Array:
        (index, values, is_known), (keys, bounds) = lookup_bc.value, extract_keys(texts)
        positions = index.get_indexer(keys)
        misses = np.flatnonzero(positions < 0)
        rare_keys = pa.ListArray.from_arrays(
            np.searchsorted(misses, bounds), keys[misses]
        )
        n_known = segment_sums(is_known[positions], bounds).astype(np.int64)
        fields = [
            np.diff(bounds),
            n_known,
            segment_sums(values[positions], bounds),
            rare_keys,
        ]
        return pa.StructArray.from_arrays(fields, ["keys", "known", "sum", "rare"])

    return apply_text_udf(
        sum_batch, "keys long, known long, sum double, rare array<long>"
    )
