"""Skew-aware joins that broadcast tables measured to be small, and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tidewell.operators.projection import quoted
from tidewell.session import materialize_with_metrics

BROADCAST_SETTING = "spark.tidewell.broadcastBytes"
BLOCK_SETTING = "spark.tidewell.joinBlockRows"

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_BLOCK_ROWS = 8192

# Only the hottest keys are salted. Any other key then accounts for less than 1 / MAX_HOT_KEYS of the join's work.
MAX_HOT_KEYS = 100_000
MAX_SPLITS = 8192
_SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class SizedTable:
    """A materialized table of known size, with any table-level ``stats`` collected during materialization."""

    rows: DataFrame
    count: int
    small: bool
    stats: dict[str, Any]

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast or sort-merge hint based on measured size, overriding Spark's estimate."""
        return broadcast(self.rows) if self.small else self.rows.hint("merge")


def sized(table: DataFrame | SizedTable, **stats: Column) -> SizedTable:
    """Materialize and measure a table. Do this once for a table that several joins or micro-batches share."""
    if isinstance(table, SizedTable):
        return table
    row_size_sql = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in table.schema
    )
    df, metrics = materialize_with_metrics(
        table, _count=F.count("*"), _bytes=expr(f"sum({row_size_sql})"), **stats
    )
    can_broadcast = (metrics["_bytes"] or 0) <= _get_broadcast_threshold(table)
    if can_broadcast:
        # A small table needs at most one partition per core, regardless of how many tasks produced it.
        df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    return SizedTable(
        df, metrics["_count"], can_broadcast, {name: metrics[name] for name in stats}
    )


def balanced_join(
    df: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_id: Sequence[str],
    table_id: Sequence[str] = (),
    row_counts: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join without letting a skewed key overload a task.

    A small ``table`` is broadcast, so ``df`` is not shuffled. Otherwise, each hot key's rows are salted into blocks
    by a hash of ``row_id``, and the table's rows for that key are replicated to every block. If the table may also
    have many rows per key, pass ``table_id`` (inner joins only) to salt both sides.

    The IDs must be stored values, never computed sums, so that salting is deterministic across task retries.
    Detecting hot keys takes a pass over ``df``, unless ``row_counts`` names a table column with its row count per key.
    """
    if table_id and how != "inner":
        raise ValueError("Only an inner join can split both of its sides")
    table, on = sized(table), list(on)
    if table.small:
        return df.join(table.hinted(), on, how)
    key_hash = _fingerprint(df, on)
    block_rows = int(df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_ROWS)))
    if row_counts:
        key_counts = table.rows.select(
            key_hash, col(row_counts).alias("_row"), lit(1).alias("_table")
        )
    else:
        key_counts = _estimate_key_counts(
            df, table.rows if table_id else None, key_hash, block_rows
        )
    splits = _compute_hot_key_splits(key_counts, block_rows)
    if not splits.count:
        return df.join(table.hinted(), on, how)
    left = _salt_and_replicate(df, splits, key_hash, row_id, own="_row", other="_table")
    right = _salt_and_replicate(
        table.rows, splits, key_hash, table_id, own="_table", other="_row"
    ).hint("merge")
    return left.join(right, [*on, "_row_block", "_table_block"], how).drop(
        "_row_block", "_table_block"
    )


def prefilter_by_key_hash(
    df: DataFrame, table: SizedTable, on: Sequence[str]
) -> DataFrame:
    """Drop nearly all rows with no match in ``table``, or return ``df`` unchanged if that would require a shuffle.

    This saves work ahead of an exact join. Only an 8-byte hash of each key is broadcast, regardless of key width.
    """
    if not can_prefilter(table):
        return df
    key_hash = _fingerprint(df, on)
    table_hashes = broadcast(table.rows.select(key_hash))
    return (
        df.select("*", key_hash)
        .join(table_hashes, "_fingerprint", "left_semi")
        .drop("_fingerprint")
    )


def can_prefilter(table: SizedTable) -> bool:
    """Return whether one hash per row of ``table`` fits within the broadcast threshold."""
    return 8 * table.count <= _get_broadcast_threshold(table.rows)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _fingerprint(df: DataFrame, on: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast(df.schema[key].dataType) for key in on)).alias(
        "_fingerprint"
    )


def _estimate_key_counts(
    df: DataFrame, table: DataFrame | None, key_hash: Column, block_rows: int
) -> DataFrame:
    """Estimate each side's row count for frequent keys from a sample. Sampling error affects only load balancing."""
    fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
    is_left = col("_left")
    keys = df.select(key_hash, lit(True).alias("_left"))
    if table is not None:
        keys = keys.unionByName(table.select(key_hash, lit(False).alias("_left")))
    count_exprs = (count_if(is_left) / fraction).alias("_row"), (
        count_if(~is_left) / fraction
    ).alias("_table")
    return keys.sample(fraction, seed=1).groupBy("_fingerprint").agg(*count_exprs)


def _compute_hot_key_splits(key_counts: DataFrame, block_rows: int) -> SizedTable:
    """Compute how many blocks the hottest keys need on each side of the join."""

    def count_blocks(side: str) -> Column:
        required_blocks = greatest(ceil(col(side) / block_rows), lit(1))
        return (
            least(required_blocks, lit(MAX_SPLITS)).cast("int").alias(f"{side}_blocks")
        )

    block_pair_count = col("_row_blocks") * col("_table_blocks")
    hot_keys = key_counts.select(
        "_fingerprint", count_blocks("_row"), count_blocks("_table")
    ).filter(block_pair_count > 1)
    return sized(hot_keys.orderBy(block_pair_count.desc()).limit(MAX_HOT_KEYS))


def _salt_and_replicate(
    df: DataFrame,
    splits: SizedTable,
    key_hash: Column,
    id_cols: Sequence[str],
    own: str,
    other: str,
) -> DataFrame:
    """Salt each row into one block on its own side, and replicate it for every block on the other side."""
    own_blocks, other_blocks = (
        coalesce(f"{side}_blocks", lit(1)) for side in (own, other)
    )
    salt = pmod(xxhash64(*id_cols), own_blocks).cast("int") if id_cols else lit(0)
    return (
        df.select("*", key_hash)
        .join(splits.hinted(), "_fingerprint", "left")
        .select(
            *map(quoted, df.columns),
            salt.alias(f"{own}_block"),
            explode(sequence(lit(0), other_blocks - 1)).alias(f"{other}_block"),
        )
    )


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 24L, (sum, item) -> sum + {_byte_size_sql('item', data_type.elementType)}), 8)"
    return "8L"
