"""Parsing, formatting and arithmetic for service times.

Service times are offsets from the start of the service day (00:00 UTC) and do not wrap at midnight: ``25:10:00`` is
01:10 on the next date. Tables store them as strings, and jobs process them as integer seconds.

The format allows fewer than 3.7 million distinct seconds, and a real day has about 110,000. Several jobs rely on
this bounded cardinality: after aggregating by second, every group is small enough for a window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lpad,
    raise_error,
    substring_index,
    unix_date,
    when,
)

from timepoint.functions import ColumnOrName, as_column, with_pushdown_barrier

MINUTE = 60
HOUR = 3600
DAY = 86400

_TIME_PATTERN = r"\A *[0-9]{1,3}:[0-9]{1,3}:[0-9]{1,3} *\z"
_HOUR_PATTERN = r"\A *[0-9]{1,3} *\z"

# Fast path: nearly all times are HH:MM:SS, which matches and parses twice as fast as the general format.
_CANONICAL_TIME_PATTERN = r"\A\d\d:\d\d:\d\d\z"
_CANONICAL_HOUR_PATTERN = r"\A\d\d\z"


def is_service_time(text: ColumnOrName) -> Column:
    """Return whether the text matches ``h:m:s`` with one to three digits per field, ignoring surrounding spaces."""
    return as_column(text).rlike(_TIME_PATTERN)


def service_seconds(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a time into seconds since the start of the service day.

    Invalid times return null, or fail the job if ``strict`` is set.
    """
    text = as_column(text)
    fixed_width_parts = (text.substr(start, 2) for start in (1, 4, 7))
    delimited_parts = (
        substring_index(substring_index(text, ":", index), ":", -1)
        for index in (1, 2, 3)
    )
    parsed = when(
        text.rlike(_CANONICAL_TIME_PATTERN), _to_seconds(*fixed_width_parts)
    ).when(is_service_time(text), _to_seconds(*delimited_parts))
    if strict:
        return parsed.otherwise(
            raise_error(format_string("not a service time: '%s'", text))
        )
    return parsed


def _to_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
    return (
        hours.cast("long") * HOUR + minutes.cast("long") * MINUTE + seconds.cast("long")
    )


def with_valid_seconds(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Parse the time column ``text`` into seconds as ``output_col``, dropping rows with invalid times."""
    return df.withColumn(
        output_col, with_pushdown_barrier(service_seconds(text))
    ).filter(col(output_col).isNotNull())


def service_hour(text: ColumnOrName) -> Column:
    """Extract the hour without wrapping at 24. Text after the first colon is not validated."""
    hour = substring_index(text, ":", 1)
    return when(
        hour.rlike(_CANONICAL_HOUR_PATTERN) | hour.rlike(_HOUR_PATTERN),
        hour.cast("int"),
    )


def shift_seconds(seconds: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Shift a time by whole minutes, clipping at the start of the service day."""
    shifted = as_column(seconds) + as_column(minutes).cast("long") * MINUTE
    return when(shifted < 0, 0).otherwise(shifted)


def format_service_time(seconds: ColumnOrName) -> Column:
    """Format seconds as zero-padded ``HH:MM:SS``. The hour may have more than two digits."""
    seconds = as_column(seconds)
    hours = floor(seconds / HOUR)
    return concat(
        when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        lit(":"),
        lpad(floor(seconds % HOUR / MINUTE).cast("string"), 2, "0"),
        lit(":"),
        lpad((seconds % MINUTE).cast("string"), 2, "0"),
    )


def epoch_seconds(service_date: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Convert a service date and time to epoch seconds, regardless of the session time zone."""
    return unix_date(service_date).cast("long") * DAY + as_column(seconds)


def utc_date(epoch_second: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(as_column(epoch_second) / DAY).cast("int"))


def period_start(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Round seconds down to a multiple of ``period_seconds``."""
    return floor(as_column(seconds) / period_seconds) * period_seconds
