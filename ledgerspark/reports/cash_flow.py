"""Cash flow and balance reports. All statuses are included, even cancelled.

Window functions run over daily totals, so partition size is bounded by the number of days rather
than by a tenant's row count.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import ledger
from ledgerspark.functions.money import cast_to_total_type, or_zero, total
from ledgerspark.operators.frames import union_all
from ledgerspark.tables import TENANT


def flow_totals() -> list[Column]:
    """Return non-null sum expressions for the four cash flow measures."""
    return [total(amount).alias(flow) for flow, amount in ledger.cash_flows().items()]


def _net_flow(flow_type: str) -> Column:
    return cast_to_total_type(
        F.col(f"entrada_{flow_type}") - F.col(f"saida_{flow_type}")
    )


def cash_flow_daily(installments: DataFrame) -> DataFrame:
    """Sum realized and planned inflows and outflows per tenant and day.

    Undated rows are grouped under a null date.
    """
    return installments.groupBy(TENANT, ledger.cash_date().alias("data_ref")).agg(
        *(F.sum(amount).alias(flow) for flow, amount in ledger.cash_flows().items())
    )


def cash_projection(installments: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return daily flows from ``as_of`` to ``days`` days later, with daily net as ``saldo``."""
    upcoming = installments.where(
        ledger.cash_date().between(as_of, as_of + timedelta(days=days))
    )
    net = cast_to_total_type(_net_flow("realizada") + _net_flow("prevista"))
    return cash_flow_daily(upcoming).withColumn("saldo", net)


def cash_flow_series(installments: DataFrame) -> DataFrame:
    """Return daily flows for charting, with null amounts replaced by zero."""
    return installments.groupBy(TENANT, ledger.cash_date().alias("data")).agg(
        *flow_totals()
    )


def running_balance(installments: DataFrame) -> DataFrame:
    """Return daily flows with the cumulative realized net, excluding account opening balances."""
    running_window = Window.partitionBy(TENANT).orderBy(F.asc_nulls_last("data"))
    balance = cast_to_total_type(F.sum(_net_flow("realizada")).over(running_window))
    return cash_flow_series(installments).withColumn("saldo_acumulado", balance)


def cash_flow_totals(installments: DataFrame) -> DataFrame:
    """Sum each tenant's flows over all dates and add the realized and planned net amounts."""
    flows = installments.groupBy(TENANT).agg(*flow_totals())
    return flows.withColumns(
        {
            "saldo_realizado": _net_flow("realizada"),
            "saldo_previsto": _net_flow("prevista"),
        }
    )


def account_balances(
    accounts: DataFrame, installments: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's opening balance plus its net payments through ``as_of``."""
    join_keys = [TENANT, "conta_id"]
    movements = (
        installments.where(F.col("data_pagamento") <= as_of)
        .groupBy(*join_keys)
        .agg(
            total("valor_pago", ledger.is_ledger_side(ledger.RECEIVABLE)).alias(
                "entradas"
            ),
            total("valor_pago", ledger.is_ledger_side(ledger.PAYABLE)).alias("saidas"),
            F.max("data_pagamento").alias("ultimo_movimento"),
        )
    )
    opening_balance, inflow, outflow = map(
        or_zero, ("saldo_inicial", "entradas", "saidas")
    )
    return accounts.join(movements, join_keys, "left").select(
        *join_keys,
        "nome",
        opening_balance.alias("saldo_inicial"),
        inflow.alias("entradas"),
        outflow.alias("saidas"),
        cast_to_total_type(opening_balance + inflow - outflow).alias("saldo_atual"),
        "ultimo_movimento",
    )


def cash_shortfall(
    installments: DataFrame, accounts: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Return the timing, size and duration of each tenant's projected cash shortfall.

    The projection starts from the account opening balances plus all payments before ``as_of``.
    Unpaid installments apply on their due date, so overdue and undated ones are excluded.
    """
    balances = _projected_balances(
        _daily_movements(installments, accounts, as_of, days), days
    )
    is_negative = F.col("balance") < 0
    days_negative = F.when(is_negative, F.col("days_held")).otherwise(0)

    def offset_to_date(day_offset: Column) -> Column:
        return F.date_add(F.lit(as_of), day_offset)

    return balances.groupBy(TENANT, "saldo_abertura").agg(
        F.max_by("balance", "day").alias("saldo_final"),
        F.min("balance").alias("saldo_minimo"),
        offset_to_date(F.min(F.struct("balance", "day"))["day"]).alias("data_minimo"),
        offset_to_date(F.min(F.when(is_negative, F.col("day")))).alias(
            "primeiro_negativo"
        ),
        F.sum(days_negative).cast("int").alias("dias_negativos"),
    )


def _daily_movements(
    installments: DataFrame, accounts: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Sum net cash flow (``moved``) per tenant and ``day`` offset from ``as_of``.

    Day 0 also holds the opening balance in ``opening``.
    """
    is_paid = F.col("data_pagamento").isNotNull()
    amount = ledger.signed_amount(
        F.when(is_paid, F.col("valor_pago")).otherwise(F.col("valor_previsto"))
    )
    day_offset = F.datediff(ledger.cash_date(), F.lit(as_of))
    in_horizon = day_offset.between(0, days)
    movements = installments.select(
        TENANT,
        F.when(in_horizon, day_offset).otherwise(0).alias("day"),
        F.when(is_paid & (day_offset < 0), amount).alias("opening"),
        F.when(in_horizon, amount).alias("moved"),
    )
    opening_balances = accounts.selectExpr(
        TENANT, "0 AS day", "saldo_inicial AS opening"
    )
    day_zero_rows = installments.selectExpr(TENANT, "0 AS day")
    return (
        union_all([movements, opening_balances, day_zero_rows])
        .groupBy(TENANT, "day")
        .agg(total("opening").alias("opening"), total("moved").alias("moved"))
    )


def _projected_balances(movements: DataFrame, days: int) -> DataFrame:
    """Return the closing balance of each day with movements and the number of days it applies."""
    running_window = Window.partitionBy(TENANT).orderBy("day")
    return movements.select(
        TENANT,
        "day",
        cast_to_total_type(F.sum("opening").over(running_window)).alias(
            "saldo_abertura"
        ),
        cast_to_total_type(
            F.sum(F.col("opening") + F.col("moved")).over(running_window)
        ).alias("balance"),
        (F.lead("day", 1, days + 1).over(running_window) - F.col("day")).alias(
            "days_held"
        ),
    )
