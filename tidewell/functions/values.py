"""Validation and rounding for measurements and coordinates."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    format_string,
    greatest,
    least,
    lit,
    nanvl,
    rint,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Uses a range check to allow Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    # Infinity times zero is NaN. Unlike a CASE, plain arithmetic lets Spark evaluate an expensive ``value`` only once.
    return nanvl(value * 0.0 + value, lit(None).cast("double"))


def is_valid_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Check that latitude is within [-90, 90] and longitude is within [-180, 180] degrees."""
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def grid_index(degrees: Column | str, cell_degrees: float = 1.0) -> Column:
    """Return the grid cell index of a coordinate. Rounds down, so -148.7 falls in cell -149."""
    return floor(as_column(degrees) / float(cell_degrees))


def round_decimal(value: Column | str, places: int = 3) -> Column:
    """Round to 15 significant digits, then to ``places`` decimal places with ties away from zero.

    Means of decimal readings often fall exactly on a tie. The first step removes floating-point summation error, so
    the result does not depend on the order in which partitions were summed.
    """
    formatted = format_string("%.14e", as_column(value))
    return coalesce(
        formatted.try_cast(f"decimal(38,{places})").cast("double"),
        formatted.try_cast("double"),
    )


def whole_kilometres(metres: Column | str) -> Column:
    """Convert metres to whole kilometres, rounding half to even."""
    return rint(as_column(metres) / 1000.0)


def bounded_mean(value: Column | str) -> Column:
    """Return the mean clamped to the minimum and maximum, so that the mean of identical values is exact."""
    return least(greatest(avg(value), F.min(value)), F.max(value))
