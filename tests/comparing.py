"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB lets NaN pass range filters unless can_have_nan is set.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-6,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error does not affect row order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def group_members_by_label(
    df: DataFrame, label_column: str, member_column: str
) -> set[frozenset]:
    """Return the set of members in each group, discarding the label values."""
    return {
        frozenset(members)
        for _, members in df.groupBy(label_column)
        .agg(collect_list(member_column))
        .collect()
    }


def assert_valid_signal_ids(
    signals: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Assert that rows in ``previous_df`` are unchanged and new rows have a ``created_at`` and unique, higher IDs.

    Return the new rows.
    """
    previous_max_id = (
        0 if previous_df is None else previous_df.groupBy().max("signal_id").first()[0]
    )
    existing_df = signals.filter(signals.signal_id <= previous_max_id)
    inserted_df = signals.filter(signals.signal_id > previous_max_id)
    assert_same_rows(
        existing_df, signals.limit(0) if previous_df is None else previous_df
    )
    assert (
        len(
            set(
                inserted_df.selectExpr(
                    "count(*)", "count(DISTINCT signal_id)", "count(created_at)"
                ).first()
            )
        )
        == 1
    )
    return inserted_df
