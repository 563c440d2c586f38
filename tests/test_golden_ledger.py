"""End-to-end tests from staged JSON to reports, using a ledger small enough to verify by hand."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.mart_mappings import INSTALLMENT
from ledgerspark.queries.context import TODAY
from ledgerspark.reports import aging, cash_flow, income, installments, sales, tenants
from ledgerspark.session import checkpoint
from ledgerspark.tables import CATEGORIES, INSTALLMENTS, REGISTRY, SALES, STAGING
from tests.helpers import make_dataframe, values

# IDs prefixed with "r" are receivables; IDs prefixed with "p" are payables.
LEDGER = """
    T1 r1  2024-03-31 100 0   -                         ABERTA    c1
    T1 r2  2024-03-30 200 50  2024-03-20                PARCIAL   c1
    T1 r3  2024-03-01 300 -   -                         ABERTA    c2
    T1 r4  2024-02-29 400 0   -                         ABERTA    c2
    T1 r5  2024-01-31 500 0   -                         ABERTA    -
    T1 r6  2024-01-30 600 0   -                         ABERTA    c1
    T1 r7  2024-01-01 700 0   -                         ABERTA    c1
    T1 r8  2023-12-31 800 0   -                         ABERTA    c1
    T1 r9  2024-03-10 900 900 2024-03-15T23:30:00-03:00 PAGA      c1
    T1 r10 -          10  0   -                         ABERTA    c1
    T1 r11 2024-03-30 20  0   -                         -         c1
    T1 r12 2024-03-30 30  0   -                         CANCELADA c1
    T1 p1  2024-03-12 250 260 2024-03-15                PAGA      c3
    T1 p2  2024-04-30 150 0   -                         ABERTA    c3
    T1 p3  2024-05-01 70  0   -                         ABERTA    c3
    T1 p4  2024-03-12 0   0   2024-03-15                ABERTA    c3
    T2 r1  2024-03-31 999 0   -                         ABERTA    c1
"""


def make_staging_row(tenant: str, record_id: str, **payload) -> dict:
    endpoint = "contas_receber" if record_id.startswith("r") else "contas_pagar"
    key = {"empresa_id": tenant, "endpoint": endpoint, "id_externo": record_id}
    return key | {"payload": json.dumps(payload)}


def get_first_tenant_values(report_df, *columns):
    return values(
        report_df.where(F.col("empresa_id") == "T1").drop("empresa_id"), *columns
    )


@pytest.fixture(scope="module")
def ledger(spark):
    field_names = ("data_vencimento", "total", "pago", "data_alteracao", "status")
    records = []
    for line in LEDGER.strip().splitlines():
        tenant, record_id, *fields, category = (
            None if cell == "-" else cell for cell in line.split()
        )
        category_refs = [{"id": category}, {"id": "second"}] if category else []
        records.append(
            make_staging_row(
                tenant,
                record_id,
                categorias=category_refs,
                **dict(zip(field_names, fields)),
            )
        )
    return checkpoint(
        INSTALLMENTS.conform(INSTALLMENT.rows(make_dataframe(spark, STAGING, records)))
    )


@pytest.fixture(scope="module")
def categories(spark):
    category_rows = [
        "T1 c1 Services RECEITA",
        "T1 c2 Goods RECEITA",
        "T1 c3 Rent DESPESA",
        "T2 c1 Other RECEITA",
    ]
    return make_dataframe(
        spark,
        CATEGORIES,
        (dict(zip(CATEGORIES.columns, row.split())) for row in category_rows),
    )


@pytest.fixture(scope="module")
def registry(spark):
    return make_dataframe(
        spark, REGISTRY, ({"id": t, "nome": t} for t in ("T1", "T2", "T3")), ativo=True
    )


def test_only_fully_paid_installments_settle_on_local_modification_date(ledger):
    settled_df = ledger.where("data_pagamento IS NOT NULL")
    assert values(settled_df, "parcela_id", "data_pagamento") == [
        ("p1", date(2024, 3, 15)),
        ("r9", date(2024, 3, 15)),
    ]


def test_settlement_compares_amounts_before_rounding(spark):
    records = [
        make_staging_row(
            "T", "r1", total=10.004, pago=10.001, data_alteracao="not read"
        ),
        make_staging_row("T", "r2", total=10.001, pago=10.004, data_alteracao="read"),
    ]
    staging_df = make_dataframe(spark, STAGING, records)
    mapped_rows = values(
        INSTALLMENT.rows(staging_df), "parcela_id", "valor_pago", "data_pagamento"
    )
    assert mapped_rows == [("r1", 10, None)]
    assert values(
        INSTALLMENT.apply(staging_df).rejects(), "id_externo", "field_name"
    ) == [("r2", "data_alteracao")]


def test_aging_bucket_boundaries(ledger):
    assert get_first_tenant_values(aging.aging_receivables(ledger, TODAY)) == [
        (None, 1, 10),
        ("01-30 dias", 2, 450),
        ("31-60 dias", 2, 900),
        ("61-90 dias", 2, 1300),
        ("90+ dias", 1, 800),
        ("A vencer", 1, 100),
    ]


def test_closed_statuses_are_configurable(ledger):
    report_df = aging.aging_receivables(ledger, TODAY, ["PAGA", "CANCELADA", "ABERTA"])
    assert get_first_tenant_values(report_df) == [("01-30 dias", 1, 150)]


def test_daily_cash_flow(ledger):
    flows_by_day = {
        day: flows
        for day, *flows in get_first_tenant_values(cash_flow.cash_flow_daily(ledger))
    }
    assert len(flows_by_day) == 13
    assert flows_by_day[None] == [0, 0, 10, 0]
    assert flows_by_day[date(2024, 3, 15)] == [900, 260, 0, 0]
    assert flows_by_day[date(2024, 3, 30)] == [0, 0, 250, 0]


def test_projection_date_range_is_inclusive(ledger):
    projected = get_first_tenant_values(
        cash_flow.cash_projection(ledger, TODAY), "data_ref", "saldo"
    )
    assert projected == [(TODAY, 100), (date(2024, 4, 30), -150)]


def test_final_running_balance_equals_realized_net_cash_flow(ledger):
    assert get_first_tenant_values(cash_flow.cash_flow_totals(ledger)) == [
        (900, 260, 3660, 220, 640, 3440)
    ]
    balances = dict(
        get_first_tenant_values(
            cash_flow.running_balance(ledger), "data", "saldo_acumulado"
        )
    )
    assert (balances[date(2024, 3, 12)], balances[None]) == (0, 640)


def test_kpi_summary(registry, ledger):
    assert values(installments.kpi_summary(registry, ledger, TODAY)) == [
        ("T1", 4560, 950, 470, 260, 3450, 0, 12, 4, 3400),
        ("T2", 999, 0, 0, 0, 0, 0, 1, 0, 999),
        ("T3", 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_trailing_income_and_category_ranking(ledger, categories):
    assert get_first_tenant_values(
        income.income_trailing(ledger, categories, TODAY)
    ) == [
        ("Rent", "DESPESA", 260, 1),
        ("Services", "RECEITA", 900, 2),
    ]
    assert get_first_tenant_values(
        income.category_ranking(ledger, categories, ["receita"])
    ) == [
        ("RECEITA", 1, "Services", 950, 3360),
        ("RECEITA", 2, "Goods", 0, 700),
    ]


def test_tenant_overview_and_list_filters(registry, ledger):
    overview_df = tenants.tenant_overview(registry, ledger)
    assert values(overview_df, "row_no", "qtd_parcelas") == [(1, 16), (2, 1), (3, 0)]
    mixed_status_df = registry.withColumn("ativo", F.col("id") != "T1")
    active_df = tenants.tenant_list(mixed_status_df, active_only=True)
    assert values(active_df, "id", "row_no") == [("T2", 1), ("T3", 2)]
    assert values(tenants.tenant_list(mixed_status_df, tenant="T1"), "id") == [("T1",)]


def test_listing_limit_applies_before_grouping_by_type(ledger):
    totals_df = installments.installment_totals(ledger, limit=2)
    assert get_first_tenant_values(
        totals_df, "tipo", "qtd_parcelas", "listed_parcelas", "listed_previsto"
    ) == [
        ("PAGAR", 4, 2, 220),
        ("RECEBER", 12, 0, 0),
    ]


def test_month_ends_exclude_incomplete_month():
    assert aging.month_ends(date(2024, 3, 30), 2) == [
        date(2024, 2, 29),
        date(2024, 1, 31),
    ]
    assert aging.month_ends(TODAY, 12)[::11] == [TODAY, date(2023, 4, 30)]


def test_recent_sales_and_kpis(spark, registry):
    records = [
        {
            "venda_id": "a",
            "numero": "10",
            "valor_total": "100.01",
            "status": "aprovado",
        },
        {"venda_id": "b", "numero": "9", "status": "APROVADO "},
        {"venda_id": "c", "valor_total": "0.05"},
    ]
    sales_df = make_dataframe(spark, SALES, records, empresa_id="T1", data_venda=TODAY)
    assert values(sales.sales_recent(sales_df), "row_no", "numero") == [
        (1, None),
        (2, "9"),
        (3, "10"),
    ]
    assert get_first_tenant_values(sales.sales_kpis(registry, sales_df, limit=2)) == [
        (
            3,
            Decimal("100.06"),
            Decimal("33.35"),
            1,
            2,
            Decimal("0.05"),
            Decimal("0.03"),
            0,
        )
    ]
