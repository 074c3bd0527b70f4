"""Backfill by replaying stored tables through a streaming query in batches, in their original arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from tidewell.session import new_scratch_path, run_concurrently
from tidewell.sources.folders import Folder

REPLAY_BATCH_COUNT = 3


def replay(
    tables: Sequence[DataFrame],
    order_col: str,
    build_writer: Callable[..., DataStreamWriter],
    deliveries: int = REPLAY_BATCH_COUNT,
) -> None:
    """Stream all rows of ``tables`` through ``build_writer``, which takes one streaming DataFrame per table.

    Each table is split into ``deliveries`` ranges of ``order_col``, which must not contain nulls. After each range is
    written to its landing directory, the query resumes from its checkpoint, processes the available data, and stops.
    """
    spark = tables[0].sparkSession
    scratch_path = new_scratch_path(spark, "replay")
    landing_dirs = [
        Folder(spark, f"{scratch_path}/landing-{index}") for index in range(len(tables))
    ]
    for landing_dir in landing_dirs:
        landing_dir.create()
    sources = [
        spark.readStream.schema(df.schema).parquet(landing_dir.path)
        for df, landing_dir in zip(tables, landing_dirs)
    ]
    writer = build_writer(*sources)
    for batch_dfs in zip(
        *run_concurrently(
            spark, lambda df: _split_into_ranges(df, order_col, deliveries), tables
        )
    ):
        for batch_df, landing_dir in zip(batch_dfs, landing_dirs):
            batch_df.write.mode("append").parquet(landing_dir.path)
        run_available_now(writer, f"{scratch_path}/checkpoint")


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    writer.option("checkpointLocation", str(checkpoint_path)).trigger(
        availableNow=True
    ).start().awaitTermination()


def _split_into_ranges(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[DataFrame]:
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    ranges = []
    for boundary in boundaries or []:
        ranges.append(df.filter(col(order_col) <= boundary))
        df = df.filter(col(order_col) > boundary)
    return ranges + [df] + [df.limit(0)] * (num_ranges - 1 - len(ranges))
