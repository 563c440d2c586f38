"""Aging and delinquency reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.feeds import RECEIVABLE_FEED
from ledgerspark.functions.ledger import (
    CANCELLED,
    CLOSED_STATUSES,
    RECEIVABLE,
    SHORT_AGING_LABELS,
    aging_bucket,
    days_past_due,
    is_open,
    is_past_due,
    is_ledger_side,
    open_balance,
)
from ledgerspark.functions.money import cast_to_total_type, safe_ratio, total
from ledgerspark.operators.mapping import Payload, PayloadMapping
from ledgerspark.operators.mart_mappings import translated_status
from ledgerspark.operators.ordering import top_per_group
from ledgerspark.tables import TENANT


def aging_receivables(
    installments: DataFrame,
    as_of: date,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Return the count and balance of open receivables per tenant and aging bucket."""
    return (
        installments.where(is_ledger_side(RECEIVABLE) & is_open(closed_statuses))
        .groupBy(TENANT, aging_bucket(days_past_due(as_of)).alias("faixa"))
        .agg(
            F.count("*").alias("qtd_parcelas"),
            cast_to_total_type(F.sum(open_balance())).alias("saldo_aberto"),
        )
    )


def _map_staged_receivable(payload: Payload) -> dict[str, Column]:
    return {
        "tipo": F.lit(RECEIVABLE),
        "valor_previsto": payload.amount("total"),
        "valor_pago": payload.amount("pago"),
        "data_vencimento": payload.date("data_vencimento"),
        "status": translated_status(payload),
    }


_STAGED_RECEIVABLE = PayloadMapping((RECEIVABLE_FEED,), _map_staged_receivable)


def aging_from_staging(
    staging: DataFrame, as_of: date, closed_statuses: Sequence[str] = CLOSED_STATUSES
) -> DataFrame:
    """Compute receivables aging from staged JSON, including tenants with a blocked mart refresh."""
    return aging_receivables(_STAGED_RECEIVABLE.rows(staging), as_of, closed_statuses)


def aging_detail(
    installments: DataFrame,
    as_of: date,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Return receivables and payables aging with planned, paid and open amounts.

    Rows are numbered in display order.
    """
    bucket = aging_bucket(days_past_due(as_of), SHORT_AGING_LABELS)
    bucket_rank = F.array_position(F.lit(list(SHORT_AGING_LABELS)), F.col("faixa"))
    display_window = Window.partitionBy(TENANT).orderBy(
        "tipo", bucket_rank.asc_nulls_last()
    )
    return (
        installments.where(is_open(closed_statuses))
        .groupBy(TENANT, "tipo", bucket.alias("faixa"))
        .agg(
            F.count("*").alias("qtd_parcelas"),
            total(open_balance()).alias("saldo_aberto"),
            total("valor_previsto").alias("valor_previsto"),
            total("valor_pago").alias("valor_pago"),
        )
        .withColumn("row_no", F.row_number().over(display_window))
    )


def month_ends(as_of: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates on or before ``as_of``, latest first."""
    end_dates, cursor = [], as_of + timedelta(days=1)
    for _ in range(months):
        cursor = cursor.replace(day=1) - timedelta(days=1)
        end_dates.append(cursor)
    return end_dates


def aging_month_ends(
    installments: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Return a snapshot of overdue receivables at each of the last ``months`` month ends.

    Partial payments have no date, so an installment counts at its full amount until it is settled.
    """
    cutoff = F.col("data_base")
    paid_on = F.col("data_pagamento")
    is_unpaid_or_late = paid_on.isNull() | (paid_on > F.col("data_vencimento"))
    return (
        installments.where(is_ledger_side(RECEIVABLE) & is_open([CANCELLED]))
        .where(is_past_due(as_of) & is_unpaid_or_late)
        .withColumn("data_base", F.explode(F.lit(month_ends(as_of, months))))
        .where(
            (F.col("data_vencimento") < cutoff)
            & (paid_on.isNull() | (paid_on > cutoff))
        )
        .groupBy(TENANT, cutoff, aging_bucket(days_past_due(cutoff)).alias("faixa"))
        .agg(
            F.count("*").alias("qtd_parcelas"),
            total("valor_previsto").alias("valor_previsto"),
        )
    )


def delinquency_rate(installments: DataFrame, as_of: date) -> DataFrame:
    """Compute the share of the receivables due in each month that is still unpaid."""
    return (
        installments.where(is_ledger_side(RECEIVABLE) & is_open([CANCELLED]))
        .where(is_past_due(as_of) & F.col("valor_previsto").isNotNull())
        .groupBy(TENANT, F.trunc("data_vencimento", "month").alias("mes"))
        .agg(
            F.count("*").alias("qtd_parcelas"),
            total("valor_previsto").alias("valor_devido"),
            total(open_balance(), is_open()).alias("valor_vencido"),
        )
        .withColumn(
            "inadimplencia", safe_ratio(F.col("valor_vencido"), F.col("valor_devido"))
        )
    )


def top_debtors(installments: DataFrame, as_of: date, top_n: int = 10) -> DataFrame:
    """Return each tenant's top debtors by overdue balance, with their share of the tenant total."""
    overdue = installments.where(
        is_ledger_side(RECEIVABLE) & is_open() & is_past_due(as_of)
    ).where(open_balance() > 0)
    debtors = overdue.groupBy(TENANT, "pessoa_nome").agg(
        F.count("*").alias("qtd_parcelas"),
        total(open_balance()).alias("saldo_vencido"),
        F.max(days_past_due(as_of)).alias("maior_atraso"),
    )
    tenant_totals = overdue.groupBy(TENANT).agg(total(open_balance()).alias("owed"))
    order_by = [F.desc("saldo_vencido"), F.asc_nulls_last("pessoa_nome")]
    return (
        top_per_group(debtors, [TENANT], order_by, top_n)
        .join(tenant_totals, TENANT)
        .select(
            TENANT,
            "row_no",
            "pessoa_nome",
            "qtd_parcelas",
            "saldo_vencido",
            "maior_atraso",
            safe_ratio(F.col("saldo_vencido"), F.col("owed")).alias("participacao"),
        )
    )
