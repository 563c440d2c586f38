"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.tables import MONEY_TOTAL


def or_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def cast_to_total_type(amount: Column) -> Column:
    """Cast a widened decimal result back to the type that reports use for totals."""
    return amount.cast(MONEY_TOTAL)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``where``. Return zero if there are none."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return cast_to_total_type(or_zero(F.sum(amount)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
