"""Strict parsers for the feeds' date formats. Malformed or invalid dates return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date."""
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date."""
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}[0-9]{{4}}\z"),
        _to_iso_date_string(text).try_cast("date"),
    )


def parse_compact_timestamp(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` as a ``timestamp_ntz``, independent of the session time zone."""
    time_str = concat_ws(":", text.substr(9, 2), text.substr(11, 2), text.substr(13, 2))
    timestamp_str = concat_ws(" ", _to_iso_date_string(text), time_str)
    return when(
        text.rlike(rf"\A{_YEAR_PATTERN}[0-9]{{10}}\z"),
        timestamp_str.try_cast("timestamp_ntz"),
    )


def _to_iso_date_string(digits: Column) -> Column:
    return concat_ws("-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2))
