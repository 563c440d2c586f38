"""Strict parsers for amounts, integers, dates and booleans.

Each ignores surrounding spaces and returns null for empty or malformed input, so one bad value
never fails a job. Spark's built-in casts are too lenient: they accept ``2024`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.tables import MONEY

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_AMOUNT_PATTERN = r"\A *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
_INTEGER_PATTERN = r"\A *[-+]?[0-9]+ *\z"
_DATE_PATTERN = r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|\z)"


def as_amount(text: Column) -> Column:
    """Parse a decimal amount, rounding half away from zero to cents."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def as_unrounded(text: Column) -> Column:
    """Cast a valid amount string with sub-cent precision, for comparisons before rounding."""
    return text.try_cast("decimal(38,22)")


def as_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any trailing time or UTC offset."""
    return F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def as_flag(text: Column) -> Column:
    """Parse one of ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is non-blank but failed to parse, leaving ``parsed`` null."""
    return text.isNotNull() & parsed.isNull() & (F.trim(text) != "")
