"""A persisted monthly trend, refreshed incrementally from staged signals without rereading historical values."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from tidewell.functions.times import month_start
from tidewell.operators.joins import sized
from tidewell.operators.keys import has_complete_key
from tidewell.operators.projection import filter_measured
from tidewell.plans.integrity import with_key_status
from tidewell.schema import DOUBLE, LONG, SIGNAL_KEY, SIGNALS, TEXT, TIME, columns
from tidewell.session import new_scratch_path
from tidewell.sources.inputs import read_signals, read_table
from tidewell.sources.tables import KeyedTable, Table

_MONTH_KEY = ["feature_type", "month"]
_MOMENTS_SCHEMA = columns(
    feature_type=TEXT, month=TIME, count=LONG, added=LONG, mean=DOUBLE, squares=DOUBLE
)
_READING_TYPES = {
    name: SIGNALS[name].dataType for name in [*SIGNAL_KEY, "normalized_value"]
}
_PROCESSED_ROWS_SCHEMA = columns(load_id=LONG, row_no=LONG, **_READING_TYPES)


class TrendTable:
    """Mergeable aggregates (count, mean and sum of squared deviations) per feature type and month.

    A second table tracks processed staged rows to make refreshes idempotent. Rows are identified by their signal key
    or, if it is incomplete, by the partial key together with ``load_id`` and ``row_no``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.moments = KeyedTable(spark, f"{path}/moments", _MOMENTS_SCHEMA, _MONTH_KEY)
        self.counted = Table(spark, f"{path}/counted_rows", _PROCESSED_ROWS_SCHEMA)

    def build(self, stored: DataFrame) -> None:
        """Write the initial trend from the stored signals, unless it has already been built."""
        self.moments.update(
            _compute_monthly_moments(stored).withColumn("added", lit(0)), "stored"
        )

    def refresh(self, staged: DataFrame, stored: DataFrame) -> None:
        """Merge staged rows with new keys, however late they arrive. Only the affected months are written."""
        incoming = staged.select(*_PROCESSED_ROWS_SCHEMA.names)
        existing = stored.select("signal_id", *SIGNAL_KEY)
        if self.counted.parts():
            processed = self.counted.read()
            row_id = struct("load_id", "row_no", *SIGNAL_KEY)
            keyless = processed.filter(~has_complete_key()).select(
                row_id.alias("identity")
            )
            incoming = (
                incoming.withColumn("identity", row_id)
                .join(keyless, "identity", "left_anti")
                .drop("identity")
            )
            existing = existing.unionByName(
                processed.select(col("row_no").alias("signal_id"), *SIGNAL_KEY)
            )
        new = with_key_status(
            incoming.dropna(subset=["timestamp", "feature_type"]), existing
        ).filter("status = 'new'")
        self.counted.append(new, f"refresh@{len(self.counted.parts())}")

        # This also recovers from a refresh that was interrupted between its two writes.
        pending_parts = takewhile(
            lambda part: not self.moments.has(part.label),
            reversed(self.counted.parts()),
        )
        for part in reversed(list(pending_parts)):
            self.moments.update(
                self._merged_with(self.counted.read_parts([part])), part.label
            )

    def read(self) -> DataFrame:
        """Return the trend, including the number of readings that refreshes have added to each month."""
        return self.moments.read().select(
            *_MONTH_KEY,
            col("count").alias("reading_count"),
            col("added").alias("added_count"),
            col("mean").alias("avg_value"),
            sqrt(try_divide("squares", col("count") - 1)).alias("stddev_value"),
        )

    def _merged_with(self, new_signals: DataFrame) -> DataFrame:
        """Merge the moments of the affected months using the pairwise update of Chan, Golub and LeVeque (1979)."""
        updates = sized(
            _compute_monthly_moments(new_signals).toDF(
                *_MONTH_KEY, "new_count", "new_mean", "new_squares"
            )
        )
        joined = updates.rows.join(
            self.moments.read_matching(updates, _MONTH_KEY), _MONTH_KEY, "left"
        ).fillna(0)
        old_count = col("count")
        new_count = col("new_count")
        mean_delta = col("new_mean") - col("mean")
        new_weight = new_count / (old_count + new_count)
        return joined.withColumns(
            {
                "count": old_count + new_count,
                "added": col("added") + new_count,
                "mean": col("mean") + mean_delta * new_weight,
                "squares": col("squares")
                + col("new_squares")
                + mean_delta * mean_delta * old_count * new_weight,
            }
        )


def _compute_monthly_moments(signals: DataFrame) -> DataFrame:
    return (
        filter_measured(signals)
        .groupBy("feature_type", month_start().alias("month"))
        .agg(
            count("*").alias("count"),
            avg("normalized_value").alias("mean"),
            (var_pop("normalized_value") * count("*")).alias("squares"),
        )
    )


def refresh_monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend from stored signals, refresh it with staged signals, and return it."""
    trend = TrendTable(spark, new_scratch_path(spark, "monthly-trend"))
    stored = read_signals(spark, data_dir)
    trend.build(stored)
    trend.refresh(read_table(spark, data_dir, "staged_signals"), stored)
    return trend.read()
