"""Integrity checks for staged and stored signals: unique keys, row constraints, foreign keys and WKT geometry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tidewell.functions.point_text import parse_wkt_point
from tidewell.functions.values import is_finite
from tidewell.operators import constraints
from tidewell.operators.dedupe import first_per_key
from tidewell.operators.joins import balanced_join
from tidewell.operators.keys import (
    StoredSignals,
    has_complete_key,
    materialize_batch,
    get_stored_keys,
)
from tidewell.operators.projection import fence
from tidewell.schema import NORMALIZED, POSITION, SIGNAL_KEY
from tidewell.sources.inputs import read_registry, read_signals, read_table


def dedupe_first(staged: DataFrame) -> DataFrame:
    """Deduplicate by signal key, keeping the first staged row and adding the key's row count as ``copies``."""
    return first_per_key(
        staged.select("row_no", *NORMALIZED.names), SIGNAL_KEY, count_as="copies"
    )


def with_key_status(staged: DataFrame, stored: StoredSignals) -> DataFrame:
    """Add a ``status`` column: ``stored`` (with ``stored_signal_id``), ``repeat`` (in-batch duplicate) or ``new``.

    Keys containing a null or NaN never match. Only stored or duplicate keys are joined back to the staged rows.
    """
    batch_keys = materialize_batch(
        staged.filter(has_complete_key())
        .groupBy(*SIGNAL_KEY)
        .agg(F.min("row_no").alias("first_row_no"), count("*").alias("copies"))
    )
    stored_keys = get_stored_keys(
        stored, batch_keys, stored_signal_id=F.min("signal_id")
    )
    conflicts = batch_keys.rows.join(stored_keys, SIGNAL_KEY, "left").filter(
        "copies > 1 OR stored_signal_id IS NOT NULL"
    )
    status = (
        when(col("stored_signal_id").isNotNull(), "stored")
        .when(col("row_no") > col("first_row_no"), "repeat")
        .otherwise("new")
    )
    joined = balanced_join(staged, conflicts, SIGNAL_KEY, "left", row_id=["row_no"])
    return joined.select(*staged.columns, status.alias("status"), "stored_signal_id")


def row_constraints(staged: DataFrame) -> DataFrame:
    """Return one row per staged row and violated ``rule``: required columns, string lengths and coordinate ranges."""
    rules = {**constraints.storage_rules(), **constraints.range_rules()}
    invalid_rows = staged.filter(constraints.first_broken_rule(rules).isNotNull())
    return invalid_rows.select(
        "row_no", "load_id", explode(constraints.broken_rules(rules)).alias("rule")
    )


def foreign_key_check(
    staged: DataFrame, stored: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return staged and stored signals that reference an unregistered dataset."""
    registered_ids = constraints.registered_ids(registry)

    def find_orphans(table_name: str, df: DataFrame, id_column: str) -> DataFrame:
        orphans = constraints.unregistered(
            df.select(id_column, "dataset_id"), registered_ids, [id_column]
        )
        return orphans.select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("row_id"),
            "dataset_id",
        )

    return find_orphans("staged_signals", staged, "row_no").unionByName(
        find_orphans("marine_signals", stored, "signal_id")
    )


def geometry_check(staged: DataFrame) -> DataFrame:
    """Return rows with finite coordinates whose WKT is ``missing``, ``malformed``, ``swapped`` or a ``mismatch``."""
    wkt_x, wkt_y = parse_wkt_point("geom")
    parsed = fence(
        staged.filter(is_finite("latitude") & is_finite("longitude")).select(
            "row_no",
            *POSITION,
            isnull("geom").alias("absent"),
            wkt_x.alias("x"),
            wkt_y.alias("y"),
        )
    )
    x, y, latitude, longitude = map(col, ("x", "y", *POSITION))
    is_well_formed = x.isNotNull() & y.isNotNull()
    problem = (
        when(col("absent"), "missing")
        .when(~is_well_formed, "malformed")
        .when((x == latitude) & (y == longitude), "swapped")
        .otherwise("mismatch")
    )
    return parsed.filter(~(x.eqNullSafe(longitude) & y.eqNullSafe(latitude))).select(
        "row_no",
        problem.alias("problem"),
        when(is_well_formed, x).alias("geom_longitude"),
        when(is_well_formed, y).alias("geom_latitude"),
    )


def source_id_collisions(signals: DataFrame) -> DataFrame:
    """Return source IDs with multiple timestamps or positions, e.g. from unpadded dates or simultaneous buoy readings.

    A cheap min/max comparison finds the colliding IDs, so distinct counts are computed only for that small subset.
    """
    signals_with_id = signals.filter(col("source_id").isNotNull()).select(
        "signal_id", "source_id", "timestamp", *POSITION
    )
    has_collision = expr(
        " OR ".join(f"min({name}) < max({name})" for name in ("timestamp", *POSITION))
    )
    colliding_ids = (
        signals_with_id.groupBy("source_id")
        .agg(has_collision.alias("varies"))
        .filter("varies")
    )
    return (
        balanced_join(
            signals_with_id,
            colliding_ids,
            ["source_id"],
            "left_semi",
            row_id=["signal_id"],
        )
        .groupBy("source_id")
        .agg(
            count("*").alias("signal_count"),
            count_distinct("timestamp").alias("timestamp_count"),
            count_distinct(*POSITION).alias("position_count"),
            F.min("timestamp").alias("earliest_signal"),
            F.max("timestamp").alias("latest_signal"),
        )
    )


def _read_staged_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_signals")


def dedupe_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated staged signals."""
    return dedupe_first(_read_staged_signals(spark, data_dir))


def unique_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged row as new, already stored or an in-batch duplicate."""
    keys = _read_staged_signals(spark, data_dir).select("row_no", *SIGNAL_KEY)
    return with_key_status(keys, read_signals(spark, data_dir)).drop(*SIGNAL_KEY)


def row_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations in the staged signals."""
    return row_constraints(_read_staged_signals(spark, data_dir))


def foreign_key_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged and stored signals that reference an unregistered dataset."""
    return foreign_key_check(
        _read_staged_signals(spark, data_dir),
        read_signals(spark, data_dir),
        read_registry(spark, data_dir),
    )


def geometry_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose WKT point fails validation."""
    return geometry_check(_read_staged_signals(spark, data_dir))


def source_id_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored source IDs shared by multiple observations."""
    return source_id_collisions(read_signals(spark, data_dir))
