"""Installment listings, KPIs and payment timing reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import LEDGER_FEEDS
from ledgerspark.functions.ledger import (
    PAYABLE,
    RECEIVABLE,
    days_past_due,
    is_open,
    is_past_due,
    is_ledger_side,
    open_balance,
    get_ledger_side,
)
from ledgerspark.functions.money import cast_to_total_type, or_zero, safe_ratio, total
from ledgerspark.operators.frames import union_all
from ledgerspark.operators.mapping import Payload, PayloadMapping
from ledgerspark.operators.mart_mappings import settlement_date
from ledgerspark.operators.ordering import top_per_group
from ledgerspark.tables import TENANT

LISTING_LIMIT = 500


def installment_detail(installments: DataFrame, as_of: date) -> DataFrame:
    """Return each installment with its open balance, derived status and days past due.

    The status is derived from dates alone because status values are inconsistent across feeds.
    """
    derived_status = (
        F.when(F.col("data_pagamento").isNotNull(), "LIQUIDADO")
        .when(is_past_due(as_of), "VENCIDO")
        .when(F.col("data_vencimento").isNotNull(), "A_VENCER")
        .otherwise("ABERTO")
    )
    return installments.select(
        TENANT,
        "parcela_id",
        "tipo",
        "pessoa_nome",
        "data_vencimento",
        "data_pagamento",
        "valor_previsto",
        "valor_pago",
        open_balance().alias("saldo_aberto"),
        "status",
        derived_status.alias("situacao_calculada"),
        F.when(derived_status == "VENCIDO", days_past_due(as_of))
        .otherwise(0)
        .alias("dias_atraso"),
        "descricao",
    )


def _limit_to_listing(installments: DataFrame, limit: int) -> DataFrame:
    order_by = [F.desc_nulls_last("data_vencimento"), "parcela_id"]
    return top_per_group(installments, [TENANT], order_by, limit)


def installments_recent(
    installments: DataFrame, as_of: date, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return each tenant's latest installments by due date, with null amounts replaced by zero."""
    amount_columns = ("valor_previsto", "valor_pago", "saldo_aberto")
    listing = _limit_to_listing(installment_detail(installments, as_of), limit)
    return listing.withColumns({name: or_zero(name) for name in amount_columns})


def installment_totals(
    installments: DataFrame, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Return count, planned amount and open balance per ledger side, overall and for the listing.

    The listing limit is applied before grouping by side, so one side may have no listed rows.
    """

    def aggregate_by_side(df: DataFrame, count_alias: str, prefix: str) -> DataFrame:
        return df.groupBy(TENANT, "tipo").agg(
            F.count("*").alias(count_alias),
            total("valor_previsto").alias(f"{prefix}_previsto"),
            total(open_balance()).alias(f"{prefix}_aberto"),
        )

    listing_totals = aggregate_by_side(
        _limit_to_listing(installments, limit), "listed_parcelas", "listed"
    )
    joined = aggregate_by_side(installments, "qtd_parcelas", "total").join(
        listing_totals, [TENANT, "tipo"], "left"
    )
    return joined.fillna(0)


def kpi_summary(registry: DataFrame, installments: DataFrame, as_of: date) -> DataFrame:
    """Compute each tenant's KPIs. Registered tenants without installments get zeros."""
    is_receivable = is_ledger_side(RECEIVABLE)
    is_payable = is_ledger_side(PAYABLE)
    is_overdue = is_open() & is_past_due(as_of)
    projected_balance = F.expr(
        "(total_a_receber - total_recebido) - (total_a_pagar - total_pago)"
    )
    return (
        union_all([installments, registry.select(F.col("id").alias(TENANT))])
        .groupBy(TENANT)
        .agg(
            total("valor_previsto", is_receivable).alias("total_a_receber"),
            total("valor_pago", is_receivable).alias("total_recebido"),
            total("valor_previsto", is_payable).alias("total_a_pagar"),
            total("valor_pago", is_payable).alias("total_pago"),
            total(open_balance(), is_receivable & is_overdue).alias("receber_vencido"),
            total(open_balance(), is_payable & is_overdue).alias("pagar_vencido"),
            F.count_if(is_receivable).alias("qtd_receber"),
            F.count_if(is_payable).alias("qtd_pagar"),
        )
        .withColumn("saldo_projetado", cast_to_total_type(projected_balance))
    )


def _map_settlement(payload: Payload) -> dict[str, Column]:
    return {
        "tipo": get_ledger_side(F.col("endpoint")),
        "paid": payload.amount("pago"),
        "period": F.datediff(
            settlement_date(payload), payload.date("data_competencia")
        ),
    }


_SETTLEMENT = PayloadMapping(LEDGER_FEEDS, _map_settlement)


def settlement_period(staging: DataFrame) -> DataFrame:
    """Compute mean days from accrual to settlement per ledger side.

    Returns both the simple mean and the mean weighted by amount paid. Reads from staging because
    the mart has no accrual date.
    """
    weighted_sum = F.sum(F.col("period") * F.col("paid"))
    return (
        _SETTLEMENT.rows(staging)
        .where(F.col("period").isNotNull())
        .groupBy(TENANT, "tipo")
        .agg(
            F.count("*").alias("qtd_parcelas"),
            total("paid").alias("valor_pago"),
            F.avg("period").alias("prazo_medio"),
            safe_ratio(weighted_sum, F.sum("paid")).alias("prazo_ponderado"),
        )
    )


def delay_quantiles(installments: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate payment delay quantiles and the maximum per tenant and ledger side.

    Rows with a null tenant aggregate each side across all tenants. Each quantile is an observed
    delay with a relative rank error of at most ``1 / accuracy``. The quantile sketches are small
    and mergeable, so a large tenant's rows are never shuffled to a single partition.
    """
    delays = installments.select(
        TENANT, "tipo", F.datediff("data_pagamento", "data_vencimento").alias("delay")
    ).where(F.col("delay").isNotNull())
    probabilities = {"p50_dias": 0.5, "p90_dias": 0.9, "p99_dias": 0.99}
    quantiles = F.percentile_approx("delay", list(probabilities.values()), accuracy)
    return delays.groupingSets([[TENANT, "tipo"], ["tipo"]], TENANT, "tipo").agg(
        F.count("*").alias("qtd_parcelas"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max("delay").alias("max_dias"),
    )
