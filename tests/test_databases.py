"""Tests for exports and key-constrained loads, using an embedded Derby database."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparing import assert_valid_signal_ids, assert_same_rows
from tidewell.plans.database_loads import (
    REGISTRY_TABLE,
    SETTINGS_PREFIX,
    SIGNAL_TABLE,
    get_configured_database,
    database_export_job,
    export_to_database,
    load_with_keys,
)
from tidewell.sources.inputs import read_registry, read_signals, read_table
from tidewell.sources.tables import Table


@pytest.fixture
def callers_database(spark):
    """Create two empty tables as a user might define them: unquoted identifiers, VARCHAR limits and reordered columns."""
    database = get_configured_database(spark)
    database.execute(
        spark,
        """CREATE TABLE dataset_registry (dataset_id BIGINT PRIMARY KEY, notes CLOB, source VARCHAR(300),
            schema_version VARCHAR(30), update_frequency VARCHAR(90), trust_level VARCHAR(9), ingested_at TIMESTAMP)""",
    )
    database.execute(
        spark,
        """CREATE TABLE marine_signals (signal_id BIGINT PRIMARY KEY, dataset_id BIGINT, timestamp TIMESTAMP,
            created_at TIMESTAMP, latitude DOUBLE, longitude DOUBLE, normalized_value DOUBLE, confidence_score DOUBLE,
            source_id VARCHAR(300), geom VARCHAR(300), feature_type VARCHAR(300), source_reference VARCHAR(300))""",
    )
    return database


def test_exports_to_existing_tables_in_bounded_transactions(
    spark, small_dir, callers_database
):
    signals = read_signals(spark, small_dir)
    database = replace(callers_database, connections=2, commit_rows=400)
    assert (
        export_to_database(signals, read_registry(spark, small_dir), database)[
            "marine_signals"
        ]
        == signals.count()
    )
    assert_same_rows(database.read(spark, SIGNAL_TABLE), signals, tolerance=0)


def test_export_fails_before_writing_to_table_without_nan_support(
    spark, awkward_dir, callers_database
):
    with pytest.raises(ValueError, match="NaN"):
        export_to_database(
            read_signals(spark, awkward_dir),
            read_registry(spark, awkward_dir),
            callers_database,
        )
    assert callers_database.summary(spark, SIGNAL_TABLE)[0] == 0


def test_credentials_and_connection_count_are_configurable(spark, small_dir, configure):
    # Dummy credentials for this test.
    configure(
        {
            f"{SETTINGS_PREFIX}.user": "mapper",
            f"{SETTINGS_PREFIX}.password": "not-a-secret",
            f"{SETTINGS_PREFIX}.connections": 3,
        }
    )
    database = get_configured_database(spark)
    assert (database.options["user"], database.connections) == (
        "mapper",
        3,
    ) and "not-a-secret" not in repr(database)
    export_to_database(
        read_signals(spark, small_dir).limit(0),
        read_registry(spark, small_dir).limit(0),
        database,
    )
    assert list(database.columns(spark, SIGNAL_TABLE)) == SIGNAL_TABLE.schema.names
    assert replace(database, options={}).columns(spark, SIGNAL_TABLE) == {}


def test_load_with_keys_writes_only_accepted_rows_and_enforces_constraints(
    spark, awkward_dir, tmp_path
):
    inputs = [
        read_table(spark, awkward_dir, name)
        for name in ("dataset_registry", "marine_signals", "staged_signals")
    ]
    database = get_configured_database(spark)
    outcomes, counts = load_with_keys(*inputs, database, tmp_path)
    signals = database.read(spark, SIGNAL_TABLE)
    inserted_df = outcomes.filter("outcome = 'inserted'")
    retained_df = inputs[1].join(
        inserted_df.filter("table_name = 'marine_signals'"),
        expr("signal_id = row_id"),
        "left_semi",
    )
    value_columns = ["normalized_value", "confidence_score"]
    added_df = assert_valid_signal_ids(
        signals.drop(*value_columns), retained_df.drop(*value_columns)
    )
    assert (
        added_df.count()
        == inserted_df.filter("table_name = 'staged_signals'").count()
        > 0
    )
    assert sum(counts.values()) == inserted_df.count()
    assert_same_rows(
        Table(spark, tmp_path / "signals").read().select(outcomes.columns),
        outcomes.exceptAll(inserted_df),
    )

    for statement, expected_error in (
        ("""marine_signals SET "dataset_id" = 77""", "foreign key"),
        ("""marine_signals SET "source_id" = 'same'""", "duplicate key"),
        ("""marine_signals SET "latitude" = NULL""", "NULL"),
        ("""dataset_registry SET "trust_level" = 'High'""", "check constraint"),
    ):
        with pytest.raises(Exception, match=expected_error):
            database.execute(spark, f"UPDATE {statement}")
    database.execute(spark, "DELETE FROM dataset_registry")
    assert tuple(signals.selectExpr("count(*)", "count(dataset_id)").first()) == (
        counts["marine_signals"],
        0,
    )


def test_load_with_keys_into_existing_tables_is_idempotent(
    spark, small_dir, tmp_path, callers_database
):
    inputs = [
        read_table(spark, small_dir, name)
        for name in ("dataset_registry", "marine_signals", "staged_signals")
    ]
    (outcomes, counts), (_, rerun_counts) = (
        load_with_keys(*inputs, callers_database, tmp_path) for _ in range(2)
    )
    assert (
        counts == rerun_counts
        and sum(counts.values()) == outcomes.filter("outcome = 'inserted'").count()
    )


def test_interrupted_export_resumes_without_duplicates(spark, awkward_dir):
    signals = read_signals(spark, awkward_dir)
    registry = read_registry(spark, awkward_dir)
    database = get_configured_database(spark)
    partial_counts = export_to_database(
        signals.filter("signal_id % 2 = 0"), registry, database
    )
    resumed_counts = export_to_database(signals, registry, database)
    assert (partial_counts["dataset_registry"], resumed_counts["dataset_registry"]) == (
        registry.count(),
        0,
    )
    assert (
        partial_counts["marine_signals"] + resumed_counts["marine_signals"]
        == signals.count()
    )
    assert_same_rows(database.read(spark, SIGNAL_TABLE), signals, tolerance=0)
    assert_same_rows(database.read(spark, REGISTRY_TABLE), registry)


def test_export_uses_database_url_from_session_config(spark, awkward_dir, configure):
    database = get_configured_database(spark)
    configure({f"{SETTINGS_PREFIX}.url": database.url})
    exported_df = database_export_job(spark, awkward_dir)
    assert_same_rows(database.read(spark, SIGNAL_TABLE), exported_df)


def test_export_raises_on_persistent_failure(spark, awkward_dir):
    signals = read_signals(spark, awkward_dir)
    database = get_configured_database(spark)
    duplicate_key_df = read_registry(spark, awkward_dir).withColumn(
        "dataset_id", lit(1).cast("long")
    )
    with pytest.raises(Exception, match="duplicate key"):
        export_to_database(signals, duplicate_key_df, database)
