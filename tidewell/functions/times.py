"""Parsing and arithmetic for timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and give wrong results
around DST transitions, so this module avoids them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    floor,
    from_json,
    lit,
    make_date,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    substring_index,
    to_json,
    trim,
    trunc,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from tidewell.functions.text import parse_whole_number
from tidewell.functions.values import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Pre-monsoon well levels are dated 1 June and post-monsoon levels 1 November.
PRE_MONSOON_MONTH = 6
POST_MONSOON_MONTH = 11

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A *((?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d)?|(?= *\z)))(?:Z|[+-]\d\d:\d\d)? *\z"
_US_TIMESTAMP_PATTERN = rf"\A *(\d\d)/(\d\d)/(\d{{4}}) ({_HOUR_MINUTE_PATTERN}) *\z"


def timestamp_from_parts(
    year: Column | str, month: Column | str, day: Column | str, hhmm: Column | str
) -> Column:
    """Build a timestamp from four string columns, or null if invalid. An ``hhmm`` of ``30`` means 00:30."""
    year, month, day, hhmm = (
        parse_whole_number(part) for part in (year, month, day, hhmm)
    )
    hour = floor(hhmm / 100).cast("int")
    return try_make_timestamp_ntz(
        when(year.between(1, 9999), year), month, day, hour, hhmm % 100, lit(0)
    )


def timestamp_from_text(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse ``2024-03-09``, that date with ``14:20`` or ``14:20:00`` after a space or T, or ``03/09/2024 14:20``.

    A trailing ``Z`` or offset is ignored and the wall-clock time is kept. Other input falls back to ``formats``,
    a sequence of Spark datetime patterns. Returns null if nothing matches.
    """
    iso = regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4")
    # Unlike try_to_timestamp, the JSON parser does not convert through the session time zone.
    fallbacks = (
        from_json(
            to_json(array(trim(text))),
            "array<timestamp_ntz>",
            {"timestampNTZFormat": pattern},
        )[0]
        for pattern in formats
    )
    return coalesce(
        regexp_extract(iso, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz"),
        *fallbacks,
    )


def season_timestamp(label: Column | str) -> Column:
    """The date of a column label like ``Pre-monsoon_2015 (m.b.g.l)``; null if it names no season and year."""
    name = trim(substring_index(label, "(", 1))
    year = regexp_extract(name, r"_((?!0000)\d{4})\z", 1).try_cast("int")
    season = substring_index(name, "_", 1)
    month = when(season.rlike("(?i)pre"), PRE_MONSOON_MONTH).when(
        season.rlike("(?i)post"), POST_MONSOON_MONTH
    )
    return make_date(year, month, lit(1)).cast("timestamp_ntz")


def calendar_date(timestamp: Column | str = "timestamp") -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def epoch_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the number of days since 1970-01-01."""
    return unix_date(calendar_date(timestamp))


def month_start(timestamp: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(calendar_date(timestamp), "month").cast("timestamp_ntz")


def hour_start(timestamp: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the hour."""
    return calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), F.hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)").cast("double")


def epoch_seconds(timestamp: Column | str = "timestamp") -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00, rounded down."""
    date = calendar_date(timestamp)
    seconds_since_midnight = (as_column(timestamp) - date.cast("timestamp_ntz")).cast(
        "long"
    )
    return unix_date(date).cast("long") * SECONDS_PER_DAY + seconds_since_midnight
