"""Helpers for labels, number formatting and parsing raw strings into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    substring_index,
    when,
)

from timepoint.functions import ColumnOrName, as_column


def blank_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(as_column(text), lit(""))


def coalesce_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first value that is neither null nor empty."""
    return coalesce(*map(blank_as_null, columns))


def route_label() -> Column:
    """Return the route's display label: its short name, falling back to its id."""
    return coalesce(blank_as_null("route_short_name"), "route_id").alias("route_label")


def one_decimal(value: ColumnOrName) -> Column:
    """Format to one decimal place without thousands separators, rounding the double's exact value half to even."""
    return call_function("format_number", as_column(value), lit("0.0"))


def percentage(share: ColumnOrName) -> Column:
    """Format a fraction as a percentage, such as ``12.5%``."""
    return concat(one_decimal(as_column(share) * 100), lit("%"))


def parse_count(text: Column) -> Column:
    """Parse an unsigned integer of one to nine digits, returning null if invalid."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.cast("int"))


def parse_minutes(text: Column) -> Column:
    """Parse signed whole minutes, returning null if invalid. Accept the ``.0`` suffix that spreadsheets add."""
    return when(
        text.rlike(r"\A-?[0-9]{1,9}(?:\.0)?\z"),
        substring_index(text, ".", 1).cast("int"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation, returning null if invalid. Literals such as ``NaN`` are invalid."""
    return when(
        text.rlike(
            r"\A *[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)? *\z"
        ),
        text.cast("double"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, returning null if invalid."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))
