"""Find which of a batch's keys already exist in a much larger table, without shuffling that table.

Only the partitions the batch touches are read, and its date ranges prune row groups within them. If the batch's key
hashes are small enough to broadcast, they then filter out nearly all unmatched rows. A larger batch is first reduced
to the hours it shares with the table, which removes most of the batch when its readings are mostly new.
"""

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, isnan, lit

from tidewell.functions.times import epoch_day, hour_start
from tidewell.operators.joins import (
    SizedTable,
    can_prefilter,
    prefilter_by_key_hash,
    sized,
)
from tidewell.schema import SIGNAL_KEY
from tidewell.sources.layout import compute_partition_id
from tidewell.sources.tables import Table

# Stored rows. Prefer passing the monthly table, which allows partition pruning.
StoredSignals = DataFrame | Table

# A batch's days are merged into at most MAX_PERIODS date ranges, split only at gaps longer than MIN_GAP_DAYS.
MAX_PERIODS = 16
MIN_GAP_DAYS = 7


def materialize_batch(batch: DataFrame, **stats: Column) -> SizedTable:
    """Materialize a batch and collect its days, partitions and feature type range for ``get_stored_keys``."""
    if "feature_type" in batch.columns:
        stats["types"] = array(F.min("feature_type"), F.max("feature_type"))
    return sized(
        batch,
        days=collect_set(epoch_day()),
        partitions=collect_set(compute_partition_id(batch.columns)),
        **stats,
    )


def sieved(
    stored: StoredSignals, batch: SizedTable, key_cols: Sequence[str] = SIGNAL_KEY
) -> DataFrame:
    """Return all stored rows whose key is in ``batch``, with as few false positives as possible without a shuffle."""
    if isinstance(stored, Table):
        stored = stored.read_partitions(batch.stats["partitions"], batch.stats["days"])
    stored = stored.filter(_build_period_filter(batch.stats["days"]))
    if "feature_type" in key_cols:
        stored = stored.filter(col("feature_type").between(*batch.stats["types"]))
    if not can_prefilter(batch):
        stored, batch = _prefilter_by_shared_hours(stored, batch.rows.select(*key_cols))
    return prefilter_by_key_hash(stored, batch, key_cols)


def get_stored_keys(
    stored: StoredSignals,
    batch: SizedTable,
    key_cols: Sequence[str] = SIGNAL_KEY,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per stored key, with optional ``aggregates``, covering at least the keys shared with ``batch``."""
    candidates = sieved(stored, batch, key_cols)
    if not aggregates:
        return candidates.select(*key_cols).distinct()
    return candidates.groupBy(*key_cols).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )


def exclude_stored_keys(
    df: DataFrame, stored: StoredSignals, key_cols: Sequence[str] = SIGNAL_KEY
) -> DataFrame:
    """Return the rows whose key is not in ``stored``. ``df`` must already be deduplicated by key."""
    batch = materialize_batch(df)
    return batch.rows.join(
        get_stored_keys(stored, batch, key_cols), list(key_cols), "left_anti"
    )


def has_complete_key() -> Column:
    """Check that no signal key column is null or NaN. Only complete keys can match. The result is never null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in SIGNAL_KEY)) & ~(
        isnan("latitude") | isnan("longitude")
    )


def _build_period_filter(epoch_days: Sequence[int]) -> Column:
    """Build a filter covering the days with a few date ranges. One late row could stretch a single range to years."""
    if not epoch_days:
        return lit(False)
    gaps = [
        (later - earlier, earlier, later)
        for earlier, later in pairwise(sorted(epoch_days))
    ]
    splits = [
        gap[1:] for gap in nlargest(MAX_PERIODS - 1, gaps) if gap[0] > MIN_GAP_DAYS
    ]
    bounds = sorted(
        [min(epoch_days), *(day for split in splits for day in split), max(epoch_days)]
    )
    midnight_sql = "CAST(date_from_unix_date({}) AS timestamp_ntz)".format
    periods = (
        f"timestamp >= {midnight_sql(start)} AND timestamp < {midnight_sql(end + 1)}"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return expr(" OR ".join(periods))


def _prefilter_by_shared_hours(
    stored: DataFrame, batch_keys: DataFrame
) -> tuple[DataFrame, SizedTable]:
    stored, batch_keys = (
        df.withColumn("_hour", hour_start()) for df in (stored, batch_keys)
    )
    hours = sized(
        stored.select("_hour")
        .distinct()
        .join(batch_keys.select("_hour").distinct(), "_hour")
    )
    return prefilter_by_key_hash(stored, hours, ["_hour"]).drop("_hour"), sized(
        prefilter_by_key_hash(batch_keys, hours, ["_hour"])
    )
