"""Column expressions for installment business rules, shared across reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.feeds import PAYABLE_FEED, RECEIVABLE_FEED
from ledgerspark.functions.money import or_zero
from ledgerspark.functions.text import fold

PAYABLE = "PAGAR"
RECEIVABLE = "RECEBER"
REVENUE = "RECEITA"
EXPENSE = "DESPESA"
PAID = "PAGA"
CANCELLED = "CANCELADA"
CLOSED_STATUSES = (PAID, CANCELLED)

# Inclusive upper bounds of the aging buckets in days, and their BI view and dashboard labels.
AGING_LIMITS = (0, 30, 60, 90)
AGING_LABELS = ("A vencer", "01-30 dias", "31-60 dias", "61-90 dias", "90+ dias")
SHORT_AGING_LABELS = ("A_Vencer", "01-30d", "31-60d", "61-90d", "90d+")

FLOWS = ("entrada_realizada", "saida_realizada", "entrada_prevista", "saida_prevista")


def get_ledger_side(endpoint: Column) -> Column:
    """Return the ledger side of a feed's records, or null for non-ledger feeds."""
    return F.when(endpoint == PAYABLE_FEED, PAYABLE).when(
        endpoint == RECEIVABLE_FEED, RECEIVABLE
    )


def is_ledger_side(side: str) -> Column:
    """Check whether the row is on the given side, ``PAYABLE`` or ``RECEIVABLE``."""
    return F.col("tipo") == side


def counterparty_key() -> Column:
    """Return the normalized payer or payee name as ``counterparty``; null if missing or empty."""
    return F.nullif(fold("pessoa_nome"), F.lit("")).alias("counterparty")


def signed_amount(amount: Column) -> Column:
    """Return the amount as is for receivables, negated for payables, and null otherwise."""
    return F.when(is_ledger_side(RECEIVABLE), amount).when(
        is_ledger_side(PAYABLE), -amount
    )


def is_open(closed_statuses: Sequence[str] = CLOSED_STATUSES) -> Column:
    """Check whether the status is non-null and has no exact match in ``closed_statuses``."""
    status = F.col("status")
    return status.isNotNull() & ~status.isin(*closed_statuses)


def is_past_due(as_of: date) -> Column:
    """Check whether the due date is strictly before ``as_of``."""
    return F.col("data_vencimento") < F.lit(as_of)


def days_past_due(as_of: date | Column) -> Column:
    """Return the number of days from the due date to ``as_of``; negative if not yet due."""
    return F.datediff(F.lit(as_of), "data_vencimento")


def open_balance() -> Column:
    """Return planned minus paid amount: negative if overpaid, null if no amount was planned."""
    return F.col("valor_previsto") - or_zero("valor_pago")


def aging_bucket(days_late: Column, labels: Sequence[str] = AGING_LABELS) -> Column:
    """Return the aging bucket label for ``days_late``, or null if it is null."""
    bucket = F.when(days_late > AGING_LIMITS[-1], labels[-1])
    for limit, label in zip(AGING_LIMITS, labels):
        bucket = bucket.when(days_late <= limit, label)
    return bucket


def cash_date() -> Column:
    """Return the cash flow date: the payment date, falling back to the due date."""
    return F.coalesce("data_pagamento", "data_vencimento")


def cash_flows() -> dict[str, Column]:
    """Return a column for each of ``FLOWS``: the row's amount if it matches, otherwise zero.

    A partially paid row has no payment date, so its full amount still counts as planned.
    """
    is_paid = F.col("data_pagamento").isNotNull()
    amounts = [
        F.when(condition & is_ledger_side(side), F.col(amount_col)).otherwise(0)
        for condition, amount_col in (
            (is_paid, "valor_pago"),
            (~is_paid, "valor_previsto"),
        )
        for side in (RECEIVABLE, PAYABLE)
    ]
    return dict(zip(FLOWS, amounts))
