"""Block partitioning to compare two sides of a group without sending it to one task or materializing its pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tidewell.operators.joins import balanced_join


def in_tiles(
    rows: DataFrame, group: str, row_id: str, weight: Column, capacity: int
) -> DataFrame:
    """Replicate each group's rows into tiles keyed by the group, ``left_block`` and ``right_block``.

    The boolean ``left`` column defines the two sides. Each is hash-partitioned on ``row_id`` into blocks with a total
    weight of about ``capacity``, so every left-right pair in a group appears in exactly one tile. Groups with only one
    side are dropped. ``rows`` is read more than once, so it should be materialized.
    """
    is_left = col("left")
    block_counts = rows.groupBy(group).agg(
        ceil(F.sum(when(is_left, weight)) / capacity).alias("left_blocks"),
        ceil(F.sum(when(~is_left, weight)) / capacity).alias("right_blocks"),
    )
    block_id = pmod(
        xxhash64(row_id, group),
        when(is_left, col("left_blocks")).otherwise(col("right_blocks")),
    )
    opposite_block_ids = sequence(
        lit(0), when(is_left, col("right_blocks")).otherwise(col("left_blocks")) - 1
    )
    return (
        balanced_join(rows, block_counts.dropna(), [group], row_id=[row_id])
        .withColumn("other_block", explode(opposite_block_ids))
        .select(
            *rows.columns,
            when(is_left, block_id).otherwise(col("other_block")).alias("left_block"),
            when(is_left, col("other_block")).otherwise(block_id).alias("right_block"),
        )
    )
