"""Export of warehouse tables to a relational database, for use with its spatial and reporting tools."""

import logging
from dataclasses import replace
from functools import reduce
from pathlib import Path
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    rtrim,
    struct,
    when,
)

from tidewell.functions.values import finite_or_null
from tidewell.operators.constraints import (
    first_broken_rule,
    registered_ids,
    registration_rules,
    with_refusal,
)
from tidewell.operators.joins import balanced_join
from tidewell.operators.ordered import with_serial_ids
from tidewell.schema import (
    REGISTRY,
    REGISTRY_TEXT_LIMITS,
    SIGNAL_KEY,
    SIGNAL_TEXT_LIMITS,
    SIGNALS,
    TRUST_LEVELS,
)
from tidewell.session import (
    is_local,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from tidewell.sources.database import Database, Relation
from tidewell.sources.inputs import read_registry, read_signals, read_table
from tidewell.sources.tables import Table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tidewell.export"
MAX_ATTEMPTS = 3

REGISTRY_TABLE = Relation("dataset_registry", REGISTRY)
SIGNAL_TABLE = Relation("marine_signals", SIGNALS)

KEYED_REGISTRY_TABLE = replace(
    REGISTRY_TABLE,
    required=["source", "schema_version", "trust_level", "ingested_at"],
    limits={**REGISTRY_TEXT_LIMITS, "trust_level": max(map(len, TRUST_LEVELS))},
    constraints=[f"CHECK ({{trust_level}} IN {tuple(TRUST_LEVELS)})"],
)
KEYED_SIGNAL_TABLE = replace(
    SIGNAL_TABLE,
    required=["timestamp", "latitude", "longitude", "feature_type", "created_at"],
    limits=SIGNAL_TEXT_LIMITS,
    constraints=[
        f"UNIQUE ({', '.join(f'{{{name}}}' for name in SIGNAL_KEY)})",
        "FOREIGN KEY ({dataset_id}) REFERENCES dataset_registry ({dataset_id}) ON DELETE SET NULL",
    ],
)


def export_to_database(
    signals: DataFrame, registry: DataFrame, database: Database
) -> dict[str, int]:
    """Export the registry and then the signals unchanged, and return the number of rows written to each table.

    Rows whose id already exists are skipped, so the export is idempotent and can be rerun after a failure.
    """
    exports = (REGISTRY_TABLE, registry), (SIGNAL_TABLE, signals)
    return {
        table.name: _insert_missing_rows(df, database, table) for table, df in exports
    }


def load_with_keys(
    registry: DataFrame,
    stored: DataFrame,
    staged: DataFrame,
    database: Database,
    quarantine_dir: str,
) -> tuple[DataFrame, dict[str, int]]:
    """Load empty registry and signal tables that enforce keys and constraints, or resume a failed load.

    One constraint violation would fail its whole batch, so every row is validated in Spark first. Its ``outcome`` is
    ``invalid``, ``unregistered``, ``duplicate`` or ``inserted``. Deduplication keeps the first signal, preferring
    stored to staged ones. Rejected rows go to the ``registrations`` and ``signals`` tables in ``quarantine_dir``.

    Returns the outcomes by ``table_name`` and ``row_id``, and the row count of each database table after the load.
    """
    spark = registry.sparkSession
    tables = (KEYED_REGISTRY_TABLE, KEYED_SIGNAL_TABLE)
    for table in tables:
        database.create(spark, table)
    is_accepted = col("outcome") == "inserted"
    registry_outcome = when(
        first_broken_rule(registration_rules()).isNull(), "inserted"
    ).otherwise("invalid")
    registrations = _with_row_identity(
        registry, "dataset_registry", "dataset_id"
    ).withColumn("outcome", registry_outcome)
    candidates = _with_row_identity(stored, "marine_signals", "signal_id").unionByName(
        _with_row_identity(
            staged.withColumn("created_at", localtimestamp()),
            "staged_signals",
            "row_no",
        ),
        allowMissingColumns=True,
    )
    classified = _with_load_outcome(
        candidates,
        registrations.filter(is_accepted),
        database.pads_text(spark, KEYED_SIGNAL_TABLE),
    )
    signals, metrics = materialize_with_metrics(classified, highest=F.max("signal_id"))

    for name, df in (("registrations", registrations), ("signals", signals)):
        Table(spark, f"{quarantine_dir}/{name}").replace(df.filter(~is_accepted))
    finite_cols = {
        name: finite_or_null(name) for name in ("normalized_value", "confidence_score")
    }
    accepted = signals.filter(is_accepted).withColumns(finite_cols)
    max_id = max(metrics["highest"] or 0, 0)
    new_signals = with_serial_ids(
        accepted.filter("signal_id IS NULL"), "signal_id", ["row_id"], after=max_id
    )
    _insert_missing_rows(
        registrations.filter(is_accepted), database, KEYED_REGISTRY_TABLE
    )
    _insert_missing_rows(
        accepted.filter("signal_id IS NOT NULL").unionByName(materialize(new_signals)),
        database,
        KEYED_SIGNAL_TABLE,
    )

    row_counts = {table.name: database.summary(spark, table)[0] for table in tables}
    log.info("The database holds %s rows", row_counts)
    outcomes = (
        df.select("table_name", "row_id", "outcome") for df in (registrations, signals)
    )
    return reduce(DataFrame.unionByName, outcomes), row_counts


def get_configured_database(spark: SparkSession) -> Database:
    """The database that the settings ``spark.tidewell.export.url``, ``.user``, ``.password`` and ``.connections`` name.

    A local session without a URL gets a new Derby database inside its own process, which needs no server.
    """
    settings = {
        name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
        for name in ("url", "user", "password", "connections")
    }
    credentials = {
        name: settings[name]
        for name in ("user", "password")
        if settings[name] is not None
    }
    connections = int(settings["connections"] or Database.connections)
    return Database(
        settings["url"] or _create_embedded_url(spark), credentials, connections
    )


def _create_embedded_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}.url to a database that all executors can reach"
        )
    derby_settings = spark._jvm.System.getProperties()
    # Derby may escalate a large insert to a table lock, so other connections must wait without timing out.
    derby_settings.putIfAbsent("derby.locks.waitTimeout", "-1")
    scratch_url = urlparse(new_scratch_path(spark, "database"))
    if scratch_url.scheme not in ("", "file"):
        return f"jdbc:derby:memory:{scratch_url.path};create=true"
    database_dir = Path(scratch_url.path)
    database_dir.mkdir(parents=True)
    derby_settings.putIfAbsent(
        "derby.stream.error.file", str(database_dir / "derby.log")
    )
    return f"jdbc:derby:{database_dir / 'export'};create=true"


def _with_row_identity(df: DataFrame, table_name: str, id_col: str) -> DataFrame:
    return df.withColumns({"table_name": lit(table_name), "row_id": col(id_col)})


def _with_load_outcome(
    candidates: DataFrame, registry: DataFrame, pads_text: bool
) -> DataFrame:
    """Add each row's load ``outcome``. Only duplicate keys are joined back to the rows."""
    validated = with_refusal(candidates, registered_ids(registry), ["row_id"])
    key_cols = (
        rtrim(name) if pads_text and name in SIGNAL_TEXT_LIMITS else col(name)
        for name in SIGNAL_KEY
    )
    dedup_key = struct(
        *(column.alias(name) for column, name in zip(key_cols, SIGNAL_KEY))
    )
    keyed = validated.withColumns(
        {"key": dedup_key, "turn": struct(isnull("signal_id"), "row_id")}
    )
    valid_by_key = keyed.filter("reason IS NULL AND source_id IS NOT NULL").groupBy(
        "key"
    )
    duplicate_keys = valid_by_key.agg(
        F.min("turn").alias("first_turn"), count("*").alias("copies")
    ).filter("copies > 1")
    outcome = (
        when(col("reason") == "dataset_unregistered", "unregistered")
        .when(isnotnull("reason"), "invalid")
        .when(col("turn") > col("first_turn"), "duplicate")
        .otherwise("inserted")
    )
    joined = balanced_join(keyed, duplicate_keys, ["key"], "left", row_id=["turn"])
    return joined.select(*validated.columns, outcome.alias("outcome"))


def _insert_missing_rows(df: DataFrame, database: Database, table: Relation) -> int:
    """Insert rows whose id is not yet in the table, and return the number inserted."""
    spark = df.sparkSession
    initial_count = current_count = database.summary(spark, table)[0]
    for attempts_left in reversed(range(MAX_ATTEMPTS)):
        missing = (
            materialize(
                df.join(database.read(spark, table), table.id_column, "left_anti")
            )
            if current_count
            else df
        )
        try:
            inserted_count = (
                current_count - initial_count + database.append(table, missing)
            )
            break
        except (Py4JJavaError, PySparkException):
            # A task lost just after its commit is retried, and its rows then violate the primary key.
            if not attempts_left:
                raise
            log.warning(
                "Inserting into %s failed; going on with the rows still missing",
                table.name,
                exc_info=True,
            )
            current_count = database.summary(spark, table)[0]
    log.info("%s: %d rows inserted", table.name, inserted_count)
    return inserted_count


def database_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry and signals to the configured database, and return the signals read back from it."""
    database = get_configured_database(spark)
    export_to_database(
        read_signals(spark, data_dir), read_registry(spark, data_dir), database
    )
    return database.read(spark, SIGNAL_TABLE)


def database_keyed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry, stored and staged signals into tables with key constraints, and return each row's outcome."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("dataset_registry", "marine_signals", "staged_signals")
    )
    return load_with_keys(
        *inputs,
        get_configured_database(spark),
        new_scratch_path(spark, "database-quarantine"),
    )[0]
