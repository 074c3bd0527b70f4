"""Parse and clean string columns from raw feeds."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    translate,
    when,
)

from tidewell.functions.values import as_column, finite_or_null

# Missing-value markers written by spreadsheets and data tools. Matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_present(name: str) -> Column:
    """Check that a string column's value is not a missing-value marker. Returns null for null input."""
    return expr(f"{name} NOT IN {MISSING_MARKERS}")


def null_if_missing(name: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    return when(is_present(name), col(name))


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal as a double; return null otherwise, e.g. for ``MM``, ``Dry``, ``1,5`` or ``1e999``.

    A plain cast is too lenient: it parses ``5d`` as 5, ``0x1p3`` as 8 and ``NaN`` as larger than every number.
    """
    text = as_column(text)
    return finite_or_null(
        when(text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), text.try_cast("double"))
    )


def parse_whole_number(text: Column | str) -> Column:
    """Parse a number and truncate it to an integer, so ``1400.0`` and ``0030`` become 1400 and 30."""
    return parse_number(text).try_cast("int")


def is_dry(text: Column | str) -> Column:
    """Check whether a well reading is ``dry``, ignoring case and surrounding spaces. Never returns null."""
    return coalesce(as_column(text).rlike(r"(?i)\A *dry *\z"), lit(False))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_non_word_characters(text: Column | str) -> Column:
    """Keep only Unicode letters, digits and underscores."""
    return regexp_replace(text, r"[^\p{L}\p{N}_]", "")
