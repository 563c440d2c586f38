"""Brazilian display formats, independent of the system locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "\N{EM DASH}"
NO_CATEGORY = "(sem categoria)"
MONTHS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)


def text_or_default(text: Column | str, placeholder: str = DASH) -> Column:
    """Replace null or empty text with a placeholder."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))


def _format_number(number: Column, decimals: int) -> Column:
    # Round first, because format_number uses half-even rounding.
    return F.translate(F.format_number(F.round(number, decimals), decimals), ",.", ".,")


def format_money(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``R$ 1.234,50`` or ``-R$ 0,10``."""
    sign = F.when(F.round(amount, 2) < 0, "-").otherwise("")
    return text_or_default(
        F.concat(sign, F.lit("R$\N{NO-BREAK SPACE}"), _format_number(F.abs(amount), 2))
    )


def format_integer(number: Column) -> Column:
    """Format an integer with thousands separators, e.g. ``12.345``."""
    return text_or_default(_format_number(number, 0))


def format_date(date_col: Column) -> Column:
    """Format a date as day/month/year, e.g. ``31/03/2024``."""
    return text_or_default(F.date_format(date_col, "dd/MM/yyyy"))


def format_month(date_col: Column) -> Column:
    """Format a date as month and year, e.g. ``mar. de 2024``."""
    month = F.element_at(F.lit(list(MONTHS)), F.month(date_col))
    return text_or_default(
        F.concat(month, F.lit(". de "), F.year(date_col).cast("string"))
    )


def format_iso_date(date_col: Column) -> Column:
    """Format a date as ISO 8601, e.g. ``2024-03-31``, preserving nulls."""
    return F.date_format(date_col, "yyyy-MM-dd")
