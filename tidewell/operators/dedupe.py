"""Deduplicate rows by key, using input order to choose which row to keep."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tidewell.operators.projection import quoted
from tidewell.schema import DOUBLE, LONG, TIME


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str = "row_no",
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, unchanged. Null equals null here, and NaN equals NaN.

    ``order_col`` must be unique within a key. ``count_as`` names an optional column for the row count per key.
    This is an aggregation, so a key with millions of duplicates shuffles only one row per task.
    """
    return _deduplicate_by_key(df, key_cols, order_col, count_as, "min_by")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str = "row_no"
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key. See ``first_per_key``."""
    return _deduplicate_by_key(df, key_cols, order_col, None, "max_by")


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    count_as: str | None,
    agg_func: str,
) -> DataFrame:
    # Grouping normalizes -0.0 to 0.0, so double key columns are read from the selected row like non-key columns.
    types = {field.name: field.dataType for field in df.schema}
    value_cols = [
        name for name in df.columns if name not in key_cols or types[name] == DOUBLE
    ]
    grouped = df.groupBy(
        *(
            col(name).alias(f"_key_{name}") if name in value_cols else name
            for name in key_cols
        )
    )
    count_exprs = [count("*").alias(count_as)] if count_as else []
    if all(types[name] in (LONG, DOUBLE, TIME) for name in value_cols):
        # Aggregating fixed-width columns individually lets Spark use hash aggregation instead of sorting.
        deduped_df = grouped.agg(
            *(
                expr(f"{agg_func}({quoted(name)}, {order_col}) AS {quoted(name)}")
                for name in value_cols
            ),
            *count_exprs,
        )
    else:
        row_expr = expr(
            f"{agg_func}(struct({', '.join(map(quoted, value_cols))}), {order_col}) AS _row"
        )
        deduped_df = grouped.agg(row_expr, *count_exprs).select("*", "_row.*")
    return deduped_df.select(
        *map(quoted, df.columns), *([count_as] if count_as else [])
    )
