"""Format and parse well-known text (WKT) points: ``POINT(longitude latitude)``, longitude first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, regexp_extract, when

from tidewell.functions.text import DECIMAL_PATTERN
from tidewell.functions.values import as_column, finite_or_null

_WKT_POINT_PATTERN = (
    rf"(?i)\A *+POINT *+\( *+({DECIMAL_PATTERN}) ++({DECIMAL_PATTERN}) *+\) *+\z"
)

# Enough optional decimal places to represent the smallest double.
_DECIMAL_FORMAT = "0.0" + "#" * 339


def plain_decimal(number: Column | str) -> Column:
    """Format a double as its shortest decimal string, without scientific notation: ``72.0``, ``0.0001``."""
    number = as_column(number)
    cast_is_plain = F.abs(number).between(1e-3, 1e6)
    formatted = call_function("format_number", number, lit(_DECIMAL_FORMAT))
    return when(cast_is_plain, number.cast("string")).otherwise(formatted)


def format_wkt_point(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """A position as text, such as ``POINT(72.0 19.25)``."""
    return concat(
        lit("POINT("),
        plain_decimal(longitude),
        lit(" "),
        plain_decimal(latitude),
        lit(")"),
    )


def parse_wkt_point(text: Column | str) -> tuple[Column, Column]:
    """Parse the two coordinates of a WKT point, in order. Each is null if it is non-finite or the text is malformed."""
    first, second = (
        finite_or_null(
            regexp_extract(text, _WKT_POINT_PATTERN, group).try_cast("double")
        )
        for group in (1, 2)
    )
    return first, second
