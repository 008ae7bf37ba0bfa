"""Strict date and timestamp parsing, and timezone-naive timestamp arithmetic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_SECOND = 1_000_000
POLLS_OPEN_HOUR, POLLS_CLOSE_HOUR = 6, 21

_MIN_DATE = "0001-01-01"

# Match yyyy-MM-dd and HH:mm:ss.SSSSSS. Year 0000 is not a valid calendar year.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}"


def parse_date_strict(column: str) -> Column:
    """Parse a string column as exactly yyyy-MM-dd; null if malformed or invalid."""
    text = F.col(column)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp_strict(column: str) -> Column:
    """Parse a string column as exactly yyyy-MM-dd HH:mm:ss.SSSSSS; null if malformed or invalid."""
    text = F.col(column)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Create a timestamp literal that is independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two timezone-naive timestamps, ignoring daylight saving."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the number of whole periods from 0001-01-01 to ``timestamp``; null for null input."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_literal(_MIN_DATE), F.lit(duration)
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from ``period_number``."""
    return timestamp_ntz_literal(_MIN_DATE) + F.lit(duration) * period_index
