"""Column expressions for text normalization, hashing and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null sentinel and field terminator. Neither byte occurs in valid UTF-8.
_NULL_MARK, _END_MARK = b"\xfe", b"\xff"


def normalize_text(column: Column | str) -> Column:
    """Trim and lowercase text, preserving accents and internal spaces."""
    return F.lower(F.trim(column))


def is_not_blank(column: Column | str) -> Column:
    """Check whether text contains a non-space character; null for null input."""
    return F.trim(column) != ""


def normalize_or_null(column: Column | str) -> Column:
    """Normalize text, converting blank strings to null."""
    return F.when(is_not_blank(column), normalize_text(column))


def digest(*columns: str) -> Column:
    """Return the 32-byte SHA-256 digest of string columns. Null and empty hash differently."""
    values = [
        F.coalesce(F.col(name).cast("binary"), F.lit(_NULL_MARK)) for name in columns
    ]
    delimited = [part for value in values for part in (value, F.lit(_END_MARK))]
    return F.unhex(F.sha2(F.concat(*delimited), 256))


def party_label(column: Column | str) -> Column:
    """Return the party's display name, or the string ``None`` if the party is null."""
    return F.coalesce(column, F.lit("None"))


def format_plain_decimal(number: Column) -> Column:
    """Format a percentage as its shortest round-trip decimal, without scientific notation."""
    formatted = F.format_number(number.cast("decimal(38,30)"), 30)
    return F.regexp_replace(formatted, r"(?<=[0-9])0+\z", "")
