"""Test the named reports against hand-calculated results on a minimal export."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerspark import queries, tables
from ledgerspark.queries.context import NOW
from tests.books import make_staging_row, tenant
from tests.helpers import make_arrow_table, values

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
APRIL, MAY = date(2024, 4, 1), date(2024, 5, 1)

LEDGER_COLUMNS = (
    "parcela_id tipo data_vencimento data_pagamento valor_previsto valor_pago status categoria_id"
    " centro_custo_id conta_id pessoa_nome"
)
LEDGER = """
    r1 RECEBER 2023-12-10 2024-01-20 100 100 PAGA      sales north bank Ana
    r2 RECEBER 2024-01-15 -          200 50  PARCIAL   sales north bank Ana
    r3 RECEBER 2024-01-31 -          600 -   ABERTA    lost  -     -    Bia
    r4 RECEBER 2024-01-05 -          70  -   CANCELADA sales -     -    Caio
    r5 RECEBER 2024-05-01 -          400 -   ABERTA    sales -     -    Bia
    p1 PAGAR   2024-01-10 2024-01-10 30  30  PAGA      goods north bank -
    p2 PAGAR   2024-02-10 2024-02-12 10  12  PAGA      rent  gone  safe -
    p3 PAGAR   2024-04-21 -          300 -   ABERTA    rent  -     -    -
"""


def installment(line: str) -> dict:
    pairs = zip(LEDGER_COLUMNS.split(), line.split())
    row = {column: value for column, value in pairs if value != "-"}
    return row | {
        k: date.fromisoformat(v) for k, v in row.items() if k.startswith("data_")
    }


def logged(log_id: int, endpoint: str, hours_ago: int, status: str, **columns) -> dict:
    started = NOW - timedelta(hours=hours_ago)
    return {
        "id": log_id,
        "endpoint": endpoint,
        "iniciado_em": started,
        "status": status,
        **columns,
    }


def make_paid_receivable(
    entry_id: str, amount: int, accrual_date: str, **fields
) -> dict:
    paid = {
        "total": amount,
        "pago": amount,
        "status": "PAGA",
        "data_alteracao": "2024-01-20",
    }
    return make_staging_row(
        "T",
        "contas_receber",
        id=entry_id,
        data_competencia=accrual_date,
        **paid,
        **fields,
    )


INPUT_TABLES = {
    tables.REGISTRY: [tenant("T", cnpj="1")],
    tables.TENANT_REQUESTS: [
        {"request_id": 9, "acao": "create", "cnpj": "1", "empresa_id": None}
    ],
    tables.INSTALLMENTS: list(map(installment, LEDGER.strip().splitlines())),
    tables.ACCOUNTS: [{"conta_id": "bank", "saldo_inicial": 42}, {"conta_id": "idle"}],
    tables.COST_CENTERS: [{"centro_id": "north", "nome": "North"}],
    tables.CATEGORIES: [
        {"categoria_id": "sales", "tipo": "RECEITA"},
        {"categoria_id": "goods", "tipo": "DESPESA", "considera_custo_dre": True},
        {"categoria_id": "rent", "tipo": "DESPESA"},
    ],
    tables.SALES: [{"empresa_id": "stranger", "venda_id": sale_id} for sale_id in "ab"],
    tables.RUN_LOG: [
        logged(1, "vendas", 4, "success", registros=5),
        logged(2, "vendas", 1, "error", mensagem_erro="down"),
        logged(3, "categorias", 1, "success", registros=7),
    ],
    tables.STAGING: [
        make_paid_receivable(
            "r1",
            100,
            "2024-01-10",
            data_vencimento="2023-12-10",
            categorias=[{"id": "sales"}],
        ),
        make_paid_receivable("r2", 300, "2023-12-21"),
        make_staging_row("T", "contas_pagar", id="r2", total=1),
    ],
}

# Query name -> (filter condition, columns to compare, expected rows).
EXPECTED_RESULTS = {
    "account_balances": (
        "true",
        "conta_id entradas saidas saldo_atual ultimo_movimento",
        [("bank", 100, 30, 42 + 100 - 30, date(2024, 1, 20)), ("idle", 0, 0, 0, None)],
    ),
    "cash_shortfall": (
        "true",
        "saldo_abertura saldo_final saldo_minimo primeiro_negativo dias_negativos",
        [(42 + 100 - 30 - 12, 100 - 300 + 400, 100 - 300, date(2024, 4, 21), 10)],
    ),
    "aging_month_ends": (
        "true",
        "data_base faixa qtd_parcelas valor_previsto",
        [
            (date(2023, 12, 31), "01-30 dias", 1, 100),
            (date(2024, 1, 31), "01-30 dias", 1, 200),
            (date(2024, 2, 29), "01-30 dias", 1, 600),
            (date(2024, 2, 29), "31-60 dias", 1, 200),
            (date(2024, 3, 31), "31-60 dias", 1, 600),
            (date(2024, 3, 31), "61-90 dias", 1, 200),
        ],
    ),
    "delinquency_rate": (
        "true",
        "mes qtd_parcelas valor_devido valor_vencido inadimplencia",
        [(DECEMBER, 1, 100, 0, 0), (JANUARY, 2, 800, 750, 750 / 800)],
    ),
    "top_debtors": (
        "true",
        "row_no pessoa_nome saldo_vencido maior_atraso participacao",
        [(1, "Bia", 600, 60, 0.8), (2, "Ana", 150, 76, 0.2)],
    ),
    "income_statement": (
        "true",
        "mes receita custo despesa resultado resultado_ano",
        [
            (DECEMBER, 100, 0, 0, 100, 100),
            (JANUARY, 50, 30, 0, 20, 20),
            (FEBRUARY, 0, 0, 12, -12, 8),
            (APRIL, 0, 0, 0, 0, 8),
            (MAY, 0, 0, 0, 0, 8),
        ],
    ),
    "cost_center_monthly": (
        "centro_custo_id IS NOT NULL",
        "centro_custo_id tipo mes centro_nome diferenca",
        [
            ("gone", "PAGAR", FEBRUARY, None, 2),
            ("north", "PAGAR", JANUARY, "North", 0),
            ("north", "RECEBER", DECEMBER, "North", 0),
            ("north", "RECEBER", JANUARY, "North", -150),
        ],
    ),
    "settlement_period": (
        "true",
        "tipo qtd_parcelas valor_pago prazo_medio prazo_ponderado",
        [("RECEBER", 2, 400, (10 + 30) / 2, (10 * 100 + 30 * 300) / 400)],
    ),
    "sync_history": (
        "true",
        "row_no id erro",
        [(1, 3, None), (2, 2, "down"), (3, 1, None)],
    ),
    "sync_summary": (
        "true",
        "categorias_detail vendas_status vendas_detail contas_pagar_status feeds_failed",
        [("7", "error", "down", None, 1)],
    ),
    "feed_freshness": (
        "endpoint IN ('categorias', 'contas_pagar', 'vendas')",
        "endpoint last_success_at stale",
        [
            ("categorias", NOW - timedelta(hours=1), False),
            ("contas_pagar", None, True),
            ("vendas", NOW - timedelta(hours=4), True),
        ],
    ),
    "check_constraints": (
        "true",
        "rule_name empresa_id offender row_count",
        [
            ("installment_key", "T", "r2", 2),
            ("name_required", None, "9", 1),
            ("tax_id_unique", None, "1", 2),
        ],
    ),
    "check_orphans": (
        "true",
        "table_name empresa_id orphan_rows",
        [("fato_venda", "stranger", 2)],
    ),
    "check_dimensions": (
        "true",
        "column_name missing_id valor_previsto",
        [
            ("categoria_id", "lost", 600),
            ("centro_custo_id", "gone", 10),
            ("conta_id", "safe", 10),
        ],
    ),
    "mart_reconciliation": (
        "true",
        "only_staging only_mart differing agreeing previsto_staging previsto_mart",
        [(1, 6, 1, 1, 401, 1710)],
    ),
}


@pytest.fixture(scope="module")
def tiny_export(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("tiny-export")
    for table, records in INPUT_TABLES.items():
        arrow_table = make_arrow_table(
            table, ({"empresa_id": "T"} | record for record in records)
        )
        pq.write_table(arrow_table, export_dir / f"{table.name}.parquet")
    return str(export_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_calculated_results(spark, tiny_export, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    report_df = queries.get_queries_by_name()[name](spark, tiny_export)
    assert values(report_df.where(condition), *columns.split()) == expected
