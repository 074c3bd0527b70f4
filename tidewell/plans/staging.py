"""Write signals staged by other loaders, either as atomic load appends or as row-level upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tidewell.functions.values import finite_or_null
from tidewell.operators.constraints import registered_ids, with_refusal
from tidewell.operators.dedupe import first_per_key, last_per_key
from tidewell.operators.joins import SizedTable, balanced_join, sized
from tidewell.operators.keys import (
    StoredSignals,
    has_complete_key,
    sieved,
    materialize_batch,
    get_stored_keys,
)
from tidewell.schema import NORMALIZED, SIGNAL_KEY, SIGNALS
from tidewell.session import materialize, new_scratch_path
from tidewell.sources.inputs import read_table
from tidewell.sources.layout import PARTITION, with_partition
from tidewell.sources.warehouse import Warehouse

_VALUE_COLUMN = "normalized_value"


def append_loads(
    staged: DataFrame, warehouse: Warehouse, idempotency_key: str = ""
) -> DataFrame:
    """Append each staged load atomically and return one row per load with its ``status``.

    Each load is deduplicated to the first row per key. A load is ``invalid`` if a remaining row violates a constraint,
    and in ``conflict`` if one of its keys is already stored or occurs in an earlier load. Rejected loads are quarantined.
    Pass an ``idempotency_key`` to make a failed call safe to retry.
    """
    rows = staged.select("row_no", "load_id", *NORMALIZED.names)
    deduplicated = first_per_key(rows, ["load_id", *SIGNAL_KEY], count_as="copies")
    batch = materialize_batch(
        with_refusal(
            deduplicated, registered_ids(warehouse.registry.read()), ["row_no"]
        )
    )
    load_statuses = sized(_classify_loads(batch, warehouse.signals))

    def with_status(load_rows: DataFrame) -> DataFrame:
        return balanced_join(
            load_rows, load_statuses, ["load_id"], row_id=["row_no"]
        ).select(*load_rows.columns, "status")

    is_appended = col("status") == "appended"
    warehouse.quarantine("loads").append(
        with_status(staged).filter(~is_appended), idempotency_key
    )
    warehouse.append_signals(
        with_status(batch.rows).filter(is_appended), idempotency_key
    )
    return load_statuses.rows


def _classify_loads(batch: SizedTable, stored: StoredSignals) -> DataFrame:
    """Assign each load a status. A load has no conflicts if it is the first to introduce each of its keys.

    Comparing new and total key counts avoids joining keys back to their rows, where a hot key would cause skew.
    """
    new_key_counts = (
        batch.rows.filter(has_complete_key())
        .groupBy(*SIGNAL_KEY)
        .agg(F.min("load_id").alias("load_id"))
        .join(get_stored_keys(stored, batch), SIGNAL_KEY, "left_anti")
        .groupBy("load_id")
        .agg(count("*").alias("keys_won"))
    )
    load_counts = batch.rows.groupBy("load_id").agg(
        F.sum("copies").alias("rows_offered"),
        count("*").alias("kept"),
        count("reason").alias("invalid"),
        count_if(has_complete_key()).alias("keys"),
    )
    status = (
        when(col("invalid") > 0, "invalid")
        .when(coalesce("keys_won", lit(0)) < col("keys"), "conflict")
        .otherwise("appended")
    )
    rows_inserted = when(status == "appended", col("kept")).otherwise(0)
    load_stats = load_counts.join(new_key_counts, "load_id", "left")
    return load_stats.select(
        "load_id",
        status.alias("status"),
        "rows_offered",
        rows_inserted.alias("rows_inserted"),
    )


def upsert_corrections(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert staged rows into the signal table: the last row per key updates the stored value or is inserted.

    Invalid rows and rows without a ``source_id`` to match on are quarantined. Returns every row of the merged
    table with its ``action`` and ``origin_id`` (the ``row_no`` for inserts, otherwise the ``signal_id``).

    Corrections are first reduced to the ids whose value changes, so only their partitions are rewritten.
    """
    signals = warehouse.signals
    batch = _quarantine_and_deduplicate(staged, warehouse)
    corrections = batch.rows.select(
        *SIGNAL_KEY, "row_no", col(_VALUE_COLUMN).alias("correct")
    )
    candidates = with_partition(
        sieved(signals, batch).select("signal_id", *SIGNAL_KEY, _VALUE_COLUMN)
    )
    matches = materialize(
        balanced_join(candidates, corrections, SIGNAL_KEY, row_id=["signal_id"]).drop(
            *SIGNAL_KEY
        )
    )
    inserts = batch.rows.join(
        matches.select("row_no").distinct(), "row_no", "left_anti"
    )
    changed_rows = matches.filter(f"NOT correct <=> {_VALUE_COLUMN}").select(
        "signal_id", "correct", PARTITION
    )
    updates = sized(changed_rows, partitions=collect_set(PARTITION))

    def apply_updates(stored: DataFrame) -> DataFrame:
        is_updated = isnotnull(PARTITION)
        return stored.join(updates.hinted(), "signal_id", "left").withColumns(
            {
                "action": when(is_updated, "updated").otherwise("unchanged"),
                _VALUE_COLUMN: when(is_updated, col("correct")).otherwise(
                    col(_VALUE_COLUMN)
                ),
            }
        )

    merged = apply_updates(signals.read()).selectExpr(
        "action", "signal_id AS origin_id", *SIGNAL_KEY, _VALUE_COLUMN
    )
    if affected_partitions := updates.stats["partitions"]:
        # Materialize the new ids before repartitioning so that a retry cannot produce duplicate ids.
        new_rows = materialize(warehouse.as_stored(inserts).select(*SIGNALS.names))
        rewritten = apply_updates(signals.read_partitions(affected_partitions)).select(
            *SIGNALS.names
        )
        signals.replace_partitions(affected_partitions, rewritten.unionByName(new_rows))
    else:
        warehouse.append_signals(inserts)
    return merged.unionByName(
        inserts.selectExpr(
            "'inserted' AS action", "row_no AS origin_id", *SIGNAL_KEY, _VALUE_COLUMN
        )
    )


def _quarantine_and_deduplicate(staged: DataFrame, warehouse: Warehouse) -> SizedTable:
    """Quarantine rows that cannot be merged and return the last valid row per key."""
    validated = with_refusal(
        staged, registered_ids(warehouse.registry.read()), ["row_no"]
    )
    validated = validated.withColumn(
        "reason", coalesce("reason", when(isnull("source_id"), "source_id_missing"))
    )
    warehouse.quarantine("corrections").append(validated.filter("reason IS NOT NULL"))
    valid_rows = validated.filter("reason IS NULL").select("row_no", *NORMALIZED.names)
    return materialize_batch(
        last_per_key(
            valid_rows.withColumn(_VALUE_COLUMN, finite_or_null(_VALUE_COLUMN)),
            SIGNAL_KEY,
        )
    )


def append_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged loads to a copy of the warehouse and return the status of each load."""
    warehouse = Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))
    return append_loads(read_table(spark, data_dir, "staged_signals"), warehouse)


def upsert_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows into a copy of the warehouse and return the merged rows."""
    warehouse = Warehouse.copy_of(spark, data_dir, new_scratch_path(spark, "warehouse"))
    return upsert_corrections(read_table(spark, data_dir, "staged_signals"), warehouse)
