"""Common row filters and helpers for controlling the query plan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidewell.functions.values import is_finite, is_valid_position


def filter_measured(signals: DataFrame) -> DataFrame:
    """Return signals with a finite value."""
    return signals.filter(is_finite("normalized_value"))


def filter_located(signals: DataFrame, feature_type: str | None = None) -> DataFrame:
    """Return rows with a valid position, optionally filtered by exact feature type."""
    located = signals.filter(is_valid_position())
    return (
        located
        if feature_type is None
        else located.filter(col("feature_type") == feature_type)
    )


def readings(signals: DataFrame, feature_type: str | None = None) -> DataFrame:
    """Return signals with a finite value and a valid position, optionally filtered by exact feature type."""
    return filter_measured(filter_located(signals, feature_type))


def filter_period(signals: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Return signals from ``start`` to ``end`` inclusive. A date-only bound means midnight; None means unbounded."""
    if start is not None:
        signals = signals.filter(col("timestamp") >= lit(start).cast("timestamp_ntz"))
    if end is not None:
        signals = signals.filter(col("timestamp") <= lit(end).cast("timestamp_ntz"))
    return signals


def fence(rows: DataFrame, *names: str) -> DataFrame:
    """Add an optimization barrier so that the named columns (all by default) are evaluated exactly once.

    Predicate pushdown inlines each column's full expression into the filter, so a parsed column would be parsed again
    for every reference. Filters on a generator's output are not pushed down. A barrier on all columns also starts a
    new method in the generated code, which keeps long expressions small enough for the JVM to compile.
    """
    if not names:
        return rows.selectExpr("inline(array(struct(*)))")
    other_cols = [quoted(name) for name in rows.columns if name not in names]
    return rows.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(quoted, names))})))"
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Spread small but compute-heavy data over all shuffle partitions, which Spark would otherwise coalesce by size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and brackets literally."""
    return "`" + name.replace("`", "``") + "`"
