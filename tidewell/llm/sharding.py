"""Document sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
round-robin. Slot counts differ by at most one, and adding or removing a shard moves few documents between the
others. The table is broadcast, so assigning a document takes one hash, one lookup and no shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from tidewell.llm.frames import restore_columns, stash_columns
from tidewell.schema import LONG, TEXT, columns
from tidewell.session import create_local_dataframe

DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast lookup table.
MAX_SLOTS = 1 << 21


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names stay the same as ``count`` grows."""
    return [f"shard-{number:05d}" for number in range(count)]


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. Order and duplicates in ``shards`` are ignored."""
    names = sorted(set(shards))
    if not 0 < len(names) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"There must be a shard, a slot for every shard, and at most {MAX_SLOTS} slots"
        )
    if slots < 2 or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime, which {slots} is not")
    table = [None] * slots
    for name, permutation in islice(
        cycle([(name, _slot_permutation(name, slots)) for name in names]), slots
    ):
        table[next(slot for slot in permutation if table[slot] is None)] = name
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    The shard key is ``doc_id``, so rows with the same id are co-located while large sources and duplicated texts are
    spread evenly. Rows with a null id are keyed by text, which may be null, empty or of any length. Empty input gives
    empty output. Keep ``slots`` fixed when resharding, and at least 100 times the number of shards.
    """
    assignments = enumerate(build_lookup_table(shards, slots))
    lookup = create_local_dataframe(
        docs.sparkSession, assignments, columns(slot=LONG, shard=TEXT)
    )
    key = coalesce(col("doc_id").cast("string"), col("text"), lit(""))
    sharded = stash_columns(docs, slot=pmod(xxhash64(key), lit(slots))).join(
        broadcast(lookup), "slot", "left"
    )
    return restore_columns(sharded, docs, "slot", "shard")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Sequence[str],
    slots: int = DEFAULT_SLOTS,
    rows_per_file: int = 1_000_000,
) -> None:
    """Write the output of ``assign_shards`` as Parquet to a new ``path``, partitioned by shard.

    Range partitioning splits a shard's slots across tasks, so no shard has to fit in a single task.
    """
    sharded = assign_shards(docs, shards, slots).repartitionByRange(
        "shard", "slot", "doc_id"
    )
    writer = sharded.sortWithinPartitions("shard", "slot", "doc_id").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _slot_permutation(name: str, slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. ``slots`` is prime, so any step visits each exactly once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % slots
    step = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
