"""Dashboard summary data, as one JSON document per active tenant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import PAYABLE, RECEIVABLE, REVENUE, is_ledger_side
from ledgerspark.operators.frames import union_all
from ledgerspark.reports.aging import aging_detail
from ledgerspark.reports.income import category_ranking
from ledgerspark.reports.installments import kpi_summary
from ledgerspark.tables import MONEY_TOTAL, TENANT

SECTIONS = ("kpis", "aging_receber", "aging_pagar", "top_receitas")
HEADLINE_KPIS = (
    "total_a_receber",
    "total_recebido",
    "total_a_pagar",
    "total_pago",
    "receber_vencido",
    "saldo_projetado",
)
DOCUMENT_SCHEMA = f"{TENANT} string, nome string, data_base date, " + ", ".join(
    f"{section} array<struct<label: string, amount: {MONEY_TOTAL}>>"
    for section in SECTIONS
)


def dashboard_documents(
    registry: DataFrame, installments: DataFrame, categories: DataFrame, as_of: date
) -> DataFrame:
    """Build one document row per active tenant. Each section holds at most ten labelled amounts.

    Only the tenant's id and name are selected from the registry, so secrets cannot leak.
    """
    stack_args = ", ".join(
        f"{index}, '{name}', {name}" for index, name in enumerate(HEADLINE_KPIS)
    )
    kpis_df = kpi_summary(registry, installments, as_of).selectExpr(
        TENANT, "'kpis'", f"stack({len(HEADLINE_KPIS)}, {stack_args})"
    )
    aging_section = F.when(is_ledger_side(RECEIVABLE), "aging_receber").when(
        is_ledger_side(PAYABLE), "aging_pagar"
    )
    aging_df = aging_detail(installments, as_of).select(
        TENANT, aging_section, "row_no", "faixa", "saldo_aberto"
    )
    revenue_df = category_ranking(installments, categories, [REVENUE]).selectExpr(
        TENANT, "'top_receitas'", "row_no", "categoria", "realizado"
    )
    entries_df = union_all(
        df.toDF(TENANT, "section", "row_no", "label", "amount")
        for df in (kpis_df, aging_df, revenue_df)
    )
    numbered_entry = F.struct("row_no", F.struct("label", "amount").alias("entry"))

    def aggregate_section(section: str) -> Column:
        sorted_entries = F.sort_array(
            F.collect_list(F.when(F.col("section") == section, numbered_entry))
        )
        return sorted_entries["entry"].alias(section)

    sections_df = entries_df.groupBy(TENANT).agg(*map(aggregate_section, SECTIONS))
    active_tenants_df = registry.where("ativo").select(
        F.col("id").alias(TENANT), "nome", F.lit(as_of).alias("data_base")
    )
    return active_tenants_df.join(sections_df, TENANT)


def write_documents(documents: DataFrame, output_dir: str) -> None:
    """Write the documents to a new directory as JSON Lines, one line per tenant."""
    documents.write.json(output_dir, ignoreNullFields=False)


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read documents with an explicit schema that keeps amounts exact to the cent."""
    return spark.read.json(input_dir, schema=DOCUMENT_SCHEMA, mode="FAILFAST")


def document_entries(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per entry, numbered from 1 within each section."""
    sections = F.map_from_arrays(F.lit(list(SECTIONS)), F.array(*SECTIONS))
    return (
        documents.select(TENANT, F.explode(sections).alias("section", "entries"))
        .select(TENANT, "section", F.posexplode("entries").alias("place", "entry"))
        .selectExpr(
            TENANT, "section", "place + 1 AS row_no", "entry.label", "entry.amount"
        )
    )
