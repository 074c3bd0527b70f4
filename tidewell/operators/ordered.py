"""Window computations over series that are too large for a single task.

A plain window sends all rows of a key to one task. Here each series is split into *chunks* of consecutive rows, the
window runs per chunk, and only a few rows per chunk are combined to propagate results across chunk boundaries.

``CHUNK_COLUMN`` holds each row's chunk id and must be non-decreasing along the series. A calendar month works when the
number of rows per month is bounded. ``partition_into_chunks`` splits any series evenly, regardless of its timestamps.
Key columns must not contain nulls.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    expr,
    last,
    least,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tidewell.schema import LONG, columns
from tidewell.session import create_local_dataframe, materialize

CHUNK_COLUMN = "_chunk"


def partition_into_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``CHUNK_COLUMN`` by range partitioning, and materialize so that all consumers see the same boundaries."""
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            CHUNK_COLUMN, spark_partition_id().cast("long")
        )
    )


def with_serial_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive ids to the rows sorted by ``order_by``, starting at ``after + 1``."""
    chunked = partition_into_chunks(df, [], order_by)
    chunk_sizes = sorted(chunked.groupBy(CHUNK_COLUMN).count().collect())
    offsets = zip(
        (chunk for chunk, _ in chunk_sizes),
        accumulate((size for _, size in chunk_sizes), initial=after),
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, columns(**{CHUNK_COLUMN: LONG, "_start": LONG})
    )
    row_number = F.row_number().over(
        Window.partitionBy(CHUNK_COLUMN).orderBy(*order_by)
    )
    numbered = chunked.join(offsets_df, CHUNK_COLUMN).withColumn(
        id_col, col("_start") + row_number
    )
    return numbered.drop(CHUNK_COLUMN, "_start")


def with_unique_ids(
    df: DataFrame, id_col: str, after: int = 0, step: int = 1
) -> DataFrame:
    """Assign unique ids of the form ``after + 1 + n * step``, without a shuffle or a second pass.

    Call this as the last step before a write. Each id is derived from the partition id and the row number within the
    partition, so task retries cannot collide. These pairs are enumerated in order of their combined bit length.
    Roughly evenly distributed rows therefore consume at most ``2 * log2(row_count)`` ids each, regardless of the
    number of partitions.
    """
    partition_expr = "(spark_partition_id() + 1L)"
    row_expr = f"((monotonically_increasing_id() & {2**33 - 1}) + 1)"
    numbered = df.selectExpr("*", f"{partition_expr} AS _task", f"{row_expr} AS _place")
    with_bit_lengths = numbered.selectExpr(
        "*", "int(log2(_task + 0.5d)) AS _a", "int(log2(_place + 0.5d)) AS _b"
    )
    # Rank pairs by combined bit length, then by the bit length of the partition number, then by value.
    rank = (
        "shiftleft(2L * _a + _b - 2, _a + _b) + shiftleft(_task - 1, _b) + _place + 1"
    )
    return with_bit_lengths.withColumn(id_col, expr(rank) * step + (after + 1)).drop(
        "_task", "_place", "_a", "_b"
    )


def with_running_total(
    chunked: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
    total: str = "_total",
) -> DataFrame:
    """Add the per-key sum of ``weight`` over preceding rows as ``output_col``, and over all rows as ``total``."""
    key_window = Window.partitionBy(*keys)
    weight_sum = F.sum("_size")
    offsets = (
        chunked.groupBy(*keys, CHUNK_COLUMN)
        .agg(F.sum(weight).alias("_size"))
        .withColumns(
            {
                "_offset": weight_sum.over(key_window.orderBy(CHUNK_COLUMN))
                - col("_size"),
                total: weight_sum.over(key_window),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, CHUNK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(weight).over(running_window) - weight
    return (
        chunked.join(offsets, [*keys, CHUNK_COLUMN])
        .withColumn(output_col, running_total)
        .drop(CHUNK_COLUMN, "_size", "_offset")
    )


def with_adjacent_values(
    chunked: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    previous: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Add the nearest non-null ``value`` before each row as ``previous``, and the nearest after it as ``following``.

    ``order_by`` must be unique among a key's rows that have a non-null value.
    """
    sort_key = when(value.isNotNull(), struct(*order_by))
    sides = [
        side for side in ((previous, max_by, asc), (following, min_by, desc)) if side[0]
    ]

    def last_non_null(
        column: Column | str, partition_cols: Sequence[str], ordering: Sequence[Column]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(window)

    boundary_values = (
        chunked.groupBy(*keys, CHUNK_COLUMN)
        .agg(*(agg_func(value, sort_key).alias(name) for name, agg_func, _ in sides))
        .withColumns(
            {
                name: last_non_null(name, keys, [direction(CHUNK_COLUMN)])
                for name, _, direction in sides
            }
        )
    )
    adjacent_values = {
        name: coalesce(
            last_non_null(
                value, [*keys, CHUNK_COLUMN], [direction(column) for column in order_by]
            ),
            col(name),
        )
        for name, _, direction in sides
    }
    # An inner join would add a null filter to one side only, and Spark would then compute ``chunked`` twice.
    return (
        chunked.join(boundary_values, [*keys, CHUNK_COLUMN], "left")
        .withColumns(adjacent_values)
        .drop(CHUNK_COLUMN)
    )


def apply_bounded_window(
    chunked: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_offset: int,
    window_func: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Apply ``window_func(df, partition_cols)``, whose frame extends at most ``max_offset`` rows in either direction.

    Interior rows are computed within their own chunk. Rows near a chunk boundary are computed in a second pass over
    the leading and trailing rows of all the key's chunks, which cover their entire frames.
    """
    chunk_window = Window.partitionBy(*keys, CHUNK_COLUMN)
    row_number = F.row_number().over(chunk_window.orderBy(*order_by))
    depth = col("_depth")
    with_depth = chunked.withColumn(
        "_depth", least(row_number, F.count("*").over(chunk_window) + 1 - row_number)
    )
    interior_rows = window_func(with_depth, [*keys, CHUNK_COLUMN]).filter(
        depth > max_offset
    )
    boundary_rows = window_func(
        with_depth.filter(depth <= 2 * max_offset), list(keys)
    ).filter(depth <= max_offset)
    return interior_rows.unionByName(boundary_rows).drop(CHUNK_COLUMN, "_depth")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and exact ``median`` per key, averaging the two middle values when the count is even.

    Spark's built-in ``median`` holds all distinct values of a key in one task's memory. This ranks them in chunks.
    """
    frequency = col("_copies")
    count_below = col("_below")
    count = col("count")
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    ranked = with_running_total(
        partition_into_chunks(value_counts, keys, [value_col]),
        keys,
        [value_col],
        frequency,
        "_below",
        total="count",
    )
    middle_values = ranked.filter(
        (2 * count_below <= count) & (2 * (count_below + frequency) >= count)
    )
    return middle_values.groupBy(*keys, "count").agg(avg(value_col).alias("median"))
