"""Publish and export the mart. Each query reads its output back as a consumer would."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.money import cast_to_total_type, total
from ledgerspark.operators.frames import union_all
from ledgerspark.queries.context import TODAY, DataSource, open_tables, read_all
from ledgerspark.session import new_scratch_path
from ledgerspark.sinks import catalog, dashboard, extract, views
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    ACCOUNTS,
    CATEGORIES,
    COST_CENTERS,
    INSTALLMENTS,
    MART_TABLES,
    REGISTRY,
    SALES,
    TENANT,
    Table,
)

_CONTROL_AMOUNTS = {
    CATEGORIES.name: None,
    COST_CENTERS.name: None,
    ACCOUNTS.name: "saldo_inicial",
    INSTALLMENTS.name: "valor_previsto",
    SALES.name: "valor_total",
    views.CASH_FLOW_VIEW: "entrada_realizada",
    views.AGING_VIEW: "saldo_aberto",
}

# SQL expressions for each dashboard view's planned, realized and open amounts.
_DASHBOARD_AMOUNTS = {
    views.SUMMARY_VIEW: (
        "total_a_receber - total_a_pagar",
        "total_recebido - total_pago",
        "receber_vencido - pagar_vencido",
    ),
    views.CASH_SERIES_VIEW: (
        "entrada_prevista - saida_prevista",
        "entrada_realizada - saida_realizada",
        None,
    ),
    views.INCOME_VIEW: ("valor_previsto", "valor_realizado", None),
    views.AGING_DETAIL_VIEW: ("valor_previsto", "valor_pago", "saldo_aberto"),
    views.INSTALLMENT_VIEW: ("valor_previsto", "valor_pago", "saldo_aberto"),
}


def _publish(
    spark: SparkSession, data: DataSource, database: str, as_of: date, *tables: Table
) -> None:
    source = open_tables(spark, data)
    output_dir = new_scratch_path(spark, "published")
    mart = {table: source.read(table) for table in tables}
    catalog.publish_mart(
        spark, mart, output_dir, database, as_of, Warehouse.buckets_for(source)
    )


def _control_totals(
    spark: SparkSession, database: str, name: str, *amount_exprs: str | None
) -> DataFrame:
    def sum_amount(amount_expr: str | None) -> Column:
        return (
            total(F.expr(amount_expr))
            if amount_expr
            else cast_to_total_type(F.lit(None))
        )

    by_tenant = spark.table(f"{database}.{name}").groupBy(F.lit(name), TENANT)
    return by_tenant.agg(F.count("*"), *map(sum_amount, amount_exprs))


def publish_mart(
    spark: SparkSession,
    data: DataSource,
    database: str = "mart_trial",
    as_of: date = TODAY,
) -> DataFrame:
    """Publish the mart and return control totals for its tables and cash flow and aging views."""
    _publish(spark, data, database, as_of, *MART_TABLES)
    columns = ("object_name", TENANT, "row_count", "amount")
    return union_all(
        _control_totals(spark, database, name, amount_expr).toDF(*columns)
        for name, amount_expr in _CONTROL_AMOUNTS.items()
    )


def publish_dashboard_views(
    spark: SparkSession,
    data: DataSource,
    database: str = "dashboard_trial",
    as_of: date = TODAY,
) -> DataFrame:
    """Publish the five dashboard views and return control totals per view and tenant."""
    _publish(spark, data, database, as_of, INSTALLMENTS, CATEGORIES)
    columns = ("view_name", TENANT, "row_count", "previsto", "realizado", "aberto")
    return union_all(
        _control_totals(spark, database, name, *amount_exprs).toDF(*columns)
        for name, amount_exprs in _DASHBOARD_AMOUNTS.items()
    )


def export_dashboard(
    spark: SparkSession, data: DataSource, as_of: date = TODAY
) -> DataFrame:
    """Write each active tenant's dashboard document and return the entries read back."""
    output_dir = new_scratch_path(spark, "dashboards")
    mart = read_all(spark, data, REGISTRY, INSTALLMENTS, CATEGORIES)
    dashboard.write_documents(dashboard.dashboard_documents(*mart, as_of), output_dir)
    return dashboard.document_entries(dashboard.read_documents(spark, output_dir))


def ledger_extract(spark: SparkSession, data: DataSource) -> DataFrame:
    """Write the ledger as CSV and return the rows read back."""
    output_dir = new_scratch_path(spark, "extract")
    mart = read_all(
        spark, data, INSTALLMENTS, REGISTRY, CATEGORIES, COST_CENTERS, ACCOUNTS
    )
    extract.write_extract(extract.ledger_extract(*mart), output_dir)
    return extract.read_extract(spark, output_dir)
