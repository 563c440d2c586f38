"""Spark SQL views over the published tables, for BI tools and the dashboard.

Persistent views must be defined in SQL, so these duplicate the logic of the matching reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from ledgerspark.functions import ledger
from ledgerspark.tables import MONEY_TOTAL

CASH_FLOW_VIEW = "vw_fluxo_caixa_diario"
AGING_VIEW = "vw_aging_receber"
SUMMARY_VIEW = "vw_resumo_financeiro"
CASH_SERIES_VIEW = "vw_fluxo_caixa"
AGING_DETAIL_VIEW = "vw_aging_detalhado"
INCOME_VIEW = "vw_dre_categoria"
INSTALLMENT_VIEW = "vw_fato_parcela"

_RECEIVABLE = f"tipo = '{ledger.RECEIVABLE}'"
_PAYABLE = f"tipo = '{ledger.PAYABLE}'"
_IS_OPEN = f"status NOT IN {ledger.CLOSED_STATUSES}"
_BALANCE = "valor_previsto - coalesce(valor_pago, 0)"
_FLOWS = {
    "entrada_realizada": f"if(data_pagamento IS NOT NULL AND {_RECEIVABLE}, valor_pago, 0)",
    "saida_realizada": f"if(data_pagamento IS NOT NULL AND {_PAYABLE}, valor_pago, 0)",
    "entrada_prevista": f"if(data_pagamento IS NULL AND {_RECEIVABLE}, valor_previsto, 0)",
    "saida_prevista": f"if(data_pagamento IS NULL AND {_PAYABLE}, valor_previsto, 0)",
}


def ledger_views(installments: str, as_of: date | None) -> dict[str, str]:
    """Return each installment view's SQL by name. Aging is relative to ``as_of`` or the query date."""
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    aging_subquery = f"(SELECT *, datediff({as_of_sql}, data_vencimento) AS late FROM {installments})"
    flow_date = "coalesce(data_pagamento, data_vencimento)"
    sums = ", ".join(f"sum({amount}) AS {flow}" for flow, amount in _FLOWS.items())
    coalesced_sums = ", ".join(
        f"{_conditional_sum_sql(amount)} AS {flow}" for flow, amount in _FLOWS.items()
    )
    is_overdue = f"{_IS_OPEN} AND late > 0"
    return {
        CASH_FLOW_VIEW: f"""
            SELECT empresa_id, {flow_date} AS data_ref, {sums} FROM {installments} GROUP BY ALL
        """,
        CASH_SERIES_VIEW: f"""
            SELECT empresa_id, {flow_date} AS data, {coalesced_sums} FROM {installments} GROUP BY ALL
        """,
        AGING_VIEW: f"""
            SELECT empresa_id, {_bucket(ledger.AGING_LABELS)} AS faixa, count(*) AS qtd_parcelas,
                   CAST(sum({_BALANCE}) AS {MONEY_TOTAL}) AS saldo_aberto
            FROM {aging_subquery} WHERE {_RECEIVABLE} AND {_IS_OPEN} GROUP BY ALL
        """,
        AGING_DETAIL_VIEW: f"""
            SELECT empresa_id, tipo, {_bucket(ledger.SHORT_AGING_LABELS)} AS faixa,
                   count(*) AS qtd_parcelas,
                   {_conditional_sum_sql(_BALANCE)} AS saldo_aberto,
                   {_conditional_sum_sql("valor_previsto")} AS valor_previsto,
                   {_conditional_sum_sql("valor_pago")} AS valor_pago
            FROM {aging_subquery} WHERE {_IS_OPEN} GROUP BY ALL
        """,
        SUMMARY_VIEW: f"""
            SELECT *, CAST((total_a_receber - total_recebido) - (total_a_pagar - total_pago)
                           AS {MONEY_TOTAL}) AS saldo_projetado
            FROM (
                SELECT empresa_id,
                       {_conditional_sum_sql("valor_previsto", _RECEIVABLE)} AS total_a_receber,
                       {_conditional_sum_sql("valor_pago", _RECEIVABLE)} AS total_recebido,
                       {_conditional_sum_sql("valor_previsto", _PAYABLE)} AS total_a_pagar,
                       {_conditional_sum_sql("valor_pago", _PAYABLE)} AS total_pago,
                       {_conditional_sum_sql(_BALANCE, f"{_RECEIVABLE} AND {is_overdue}")} AS receber_vencido,
                       {_conditional_sum_sql(_BALANCE, f"{_PAYABLE} AND {is_overdue}")} AS pagar_vencido,
                       count_if({_RECEIVABLE}) AS qtd_receber,
                       count_if({_PAYABLE}) AS qtd_pagar
                FROM {aging_subquery} GROUP BY empresa_id
            )
        """,
        INSTALLMENT_VIEW: f"""
            SELECT empresa_id, parcela_id, tipo, pessoa_nome, data_vencimento, data_pagamento,
                   valor_previsto, valor_pago, {_BALANCE} AS saldo_aberto, status,
                   CASE WHEN data_pagamento IS NOT NULL THEN 'LIQUIDADO'
                        WHEN late > 0 THEN 'VENCIDO'
                        WHEN late IS NOT NULL THEN 'A_VENCER'
                        ELSE 'ABERTO' END AS situacao_calculada,
                   if(data_pagamento IS NULL AND late > 0, late, 0) AS dias_atraso, descricao
            FROM {aging_subquery}
        """,
    }


def income_view(installments: str, categories: str) -> str:
    """Return SQL for amounts by month and category, pre-aggregated before the dimension join."""
    return f"""
        SELECT empresa_id, mes, tipo AS tipo_categoria, nome AS categoria,
               {_conditional_sum_sql("planned")} AS valor_previsto,
               {_conditional_sum_sql("paid")} AS valor_realizado,
               sum(entries) AS qtd_lancamentos
        FROM (
            SELECT empresa_id, categoria_id, trunc(data_vencimento, 'month') AS mes,
                   sum(valor_previsto) AS planned, sum(valor_pago) AS paid, count(*) AS entries
            FROM {installments} GROUP BY ALL
        ) LEFT JOIN {categories} USING (empresa_id, categoria_id)
        GROUP BY ALL
    """


def _conditional_sum_sql(amount: str, condition: str = "true") -> str:
    return f"CAST(coalesce(sum(if({condition}, {amount}, NULL)), 0) AS {MONEY_TOTAL})"


def _bucket(labels: Sequence[str]) -> str:
    when_clauses = (
        f"WHEN late <= {days} THEN '{label}'"
        for days, label in zip(ledger.AGING_LIMITS, labels)
    )
    return (
        f"CASE {' '.join(when_clauses)} WHEN late IS NOT NULL THEN '{labels[-1]}' END"
    )
