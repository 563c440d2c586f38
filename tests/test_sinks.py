"""Tests for published and exported data as read by downstream consumers."""

from __future__ import annotations

import csv
import json
import os
from datetime import date
from decimal import Decimal

import pytest

from ledgerspark.queries import exports
from ledgerspark.queries.context import TODAY, read_all
from ledgerspark.reports.aging import aging_detail, aging_receivables
from ledgerspark.reports.cash_flow import cash_flow_daily, cash_flow_series
from ledgerspark.reports.income import income_by_month
from ledgerspark.reports.installments import installment_detail, kpi_summary
from ledgerspark.sinks import catalog, dashboard, extract, views
from ledgerspark.sources import landing
from ledgerspark.tables import CATEGORIES, FEED_RECORDS, INSTALLMENTS, REGISTRY
from tests import brute_force as brute
from tests.books import make_feed_record
from tests.helpers import assert_same_rows, make_dataframe, rows, values


def test_views_match_reports_after_publish_and_republish(spark, odd_export, tmp_path):
    registry_df, installments_df, categories_df = read_all(
        spark, odd_export, REGISTRY, INSTALLMENTS, CATEGORIES
    )
    relative_path = os.path.relpath(tmp_path / "the team's mart")
    for published_df in (installments_df, installments_df.where("empresa_id = 'big'")):
        mart = {INSTALLMENTS: published_df, CATEGORIES: categories_df}
        catalog.publish_mart(spark, mart, relative_path, "bi", TODAY, buckets=4)
        expected = {
            INSTALLMENTS.name: published_df,
            views.CASH_FLOW_VIEW: cash_flow_daily(published_df),
            views.AGING_VIEW: aging_receivables(published_df, TODAY),
            views.SUMMARY_VIEW: kpi_summary(registry_df.limit(0), published_df, TODAY),
            views.CASH_SERIES_VIEW: cash_flow_series(published_df),
            views.AGING_DETAIL_VIEW: aging_detail(published_df, TODAY).drop("row_no"),
            views.INCOME_VIEW: income_by_month(published_df, categories_df),
            views.INSTALLMENT_VIEW: installment_detail(published_df, TODAY),
        }
        new_session = spark.newSession()
        for name, report_df in expected.items():
            assert new_session.table(f"bi.{name}").dtypes == report_df.dtypes
            assert_same_rows(rows(new_session.table(f"bi.{name}")), rows(report_df))


def test_single_tenant_query_prunes_other_buckets(spark, odd_export, tmp_path):
    (ledger_df,) = read_all(spark, odd_export, INSTALLMENTS)
    for num_buckets in (4, 16):
        catalog.publish_mart(
            spark,
            {INSTALLMENTS: ledger_df},
            str(tmp_path),
            "pruned",
            TODAY,
            num_buckets,
        )
        tenant_df = spark.sql(
            f"SELECT * FROM pruned.{views.INSTALLMENT_VIEW} WHERE empresa_id = 't6'"
        )
        scan = tenant_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_files = [
            file for split in scan.inputRDD().partitions() for file in split.files()
        ]
        assert len(scanned_files) == 1 < len(tenant_df.inputFiles())
        assert tenant_df.count() == ledger_df.where("empresa_id = 't6'").count()


def test_dashboard_view_totals_reconcile(spark, odd_export):
    exports.publish_dashboard_views(spark, odd_export, "agreeing")

    def sum_measure(measure, view):
        tenant_df = spark.table(f"agreeing.{view}").where("empresa_id = 'big'")
        return tenant_df.selectExpr(f"sum({measure})").first()[0]

    overdue = "if(tipo = 'RECEBER' AND faixa <> 'A_Vencer', saldo_aberto, 0)"
    received = (
        "if(tipo = 'RECEBER' AND situacao_calculada = 'LIQUIDADO', valor_pago, 0)"
    )
    assert sum_measure(overdue, "vw_aging_detalhado") == sum_measure(
        "receber_vencido", "vw_resumo_financeiro"
    )
    assert sum_measure(received, "vw_fato_parcela") == sum_measure(
        "entrada_realizada", "vw_fluxo_caixa"
    )
    assert sum_measure("valor_pago", "vw_fato_parcela") == sum_measure(
        "valor_realizado", "vw_dre_categoria"
    )


def test_rejects_invalid_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        catalog.publish_mart(spark, {}, str(tmp_path), "bi; SELECT 1")


def test_ledger_extract_round_trip_matches_reference(spark, export):
    reference = brute.ReferenceWarehouse(export)
    expected = []
    for (tenant, installment_id), row in reference.mart["fato_parcela"].items():
        category = reference.mart["dim_categoria"].get(
            (tenant, row["categoria_id"]), {}
        )
        cost_center = reference.mart["dim_centro_custo"].get(
            (tenant, row["centro_custo_id"]), {}
        )
        account = reference.mart["dim_conta_financeira"].get(
            (tenant, row["conta_id"]), {}
        )
        row |= {
            "empresa": reference.registry.get(tenant, {}).get("nome"),
            "categoria": category.get("nome"),
            "tipo_categoria": category.get("tipo"),
            "centro_custo": cost_center.get("nome"),
            "conta": account.get("nome"),
        }
        normalized_row = {
            name: None if row[name] == "" else row[name]
            for name in extract.EXTRACT.columns
        }
        expected.append(
            normalized_row | {"empresa_id": tenant, "parcela_id": installment_id}
        )
    assert_same_rows(rows(exports.ledger_extract(spark, export)), expected)


def test_special_characters_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    special_chars = ['"', ",", "\\", "\n", "\r", " ", "#", "\ufeff", "\x00", "é"]
    texts = [
        a + b + c
        for a in special_chars
        for b in ["", *special_chars]
        for c in ("", '"', "x")
    ]
    records = (
        {"empresa_id": text, "parcela_id": text, "descricao": text} for text in texts
    )
    source_df = make_dataframe(spark, extract.EXTRACT, records)
    extract.write_extract(source_df, str(tmp_path / "csv"))
    assert_same_rows(
        rows(extract.read_extract(spark, str(tmp_path / "csv"))), rows(source_df)
    )

    parsed_texts = []
    for path in (tmp_path / "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            parsed_texts += [row["descricao"] for row in csv.DictReader(csv_file)]
    assert sorted(parsed_texts) == sorted(texts)


def test_dashboard_writes_one_document_per_active_tenant_without_secrets(
    spark, odd_export, tmp_path
):
    registry_df, *mart_dfs = read_all(
        spark, odd_export, REGISTRY, INSTALLMENTS, CATEGORIES
    )
    output_path = tmp_path / "json"
    dashboard.write_documents(
        dashboard.dashboard_documents(registry_df, *mart_dfs, TODAY), str(output_path)
    )
    lines = [
        line
        for path in output_path.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    documents = [json.loads(line, parse_float=Decimal) for line in lines]
    assert sorted((d["empresa_id"],) for d in documents) == values(
        registry_df.where("ativo"), "id"
    )
    assert {tuple(d) for d in documents} == {
        ("empresa_id", "nome", "data_base", *dashboard.SECTIONS)
    }
    (idle_document,) = (
        document for document in documents if document["empresa_id"] == "idle"
    )
    assert idle_document["kpis"] == [
        {"label": label, "amount": 0} for label in dashboard.HEADLINE_KPIS
    ]
    assert idle_document["aging_pagar"] == []


def test_landed_ledger_is_partitioned_by_endpoint_and_accepts_custom_date_bounds(
    spark, tmp_path
):
    due_dates = {
        "contas_pagar": "2019-01-01",
        "contas_receber": "2024-05-01",
        "vendas": "2024-01-01",
    }
    records = (
        make_feed_record("T", endpoint, 1, data_vencimento=day)
        for endpoint, day in due_dates.items()
    )
    landing.land_records(make_dataframe(spark, FEED_RECORDS, records), str(tmp_path))
    assert {path.name for path in tmp_path.glob("endpoint=*")} == {
        f"endpoint={e}" for e in due_dates
    }

    landed_df = landing.read_landed(
        spark, str(tmp_path), list(brute.INSTALLMENT_TYPE_BY_ENDPOINT)
    )

    def get_installment_types(**bounds):
        return [
            kind
            for (kind,) in values(
                landing.ledger_window(landed_df, TODAY, **bounds), "tipo"
            )
        ]

    assert get_installment_types() == ["RECEBER"]
    assert get_installment_types(due_from=date(2019, 1, 1)) == ["PAGAR", "RECEBER"]
    assert get_installment_types(due_to=date(2024, 4, 30)) == []
