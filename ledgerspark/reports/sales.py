"""Sales listings and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import or_zero, total
from ledgerspark.operators.ordering import top_per_group
from ledgerspark.tables import MONEY, TENANT

LISTING_LIMIT = 500
APPROVED = "APROVADO"


def sales_recent(sales: DataFrame, limit: int = LISTING_LIMIT) -> DataFrame:
    """Return each tenant's most recent sales.

    Sale numbers are strings sorted in descending order, so "9" precedes "10" on the same date.
    """
    order_by = [
        F.desc_nulls_last("data_venda"),
        F.desc_nulls_first("numero"),
        "venda_id",
    ]
    listing_df = sales.select(
        TENANT,
        "venda_id",
        "numero",
        "data_venda",
        "cliente_nome",
        or_zero("valor_total").alias("valor_total"),
        "status",
        "descricao",
    )
    return top_per_group(listing_df, [TENANT], order_by, limit)


def sales_kpis(
    registry: DataFrame, sales: DataFrame, limit: int = LISTING_LIMIT
) -> DataFrame:
    """Compute count, revenue, average ticket and approvals per tenant, for all and recent sales.

    A null amount counts as zero in the average.
    """

    def aggregate_kpis(df: DataFrame, *column_names: str) -> DataFrame:
        sale_count = F.count("*")
        revenue = total("valor_total")
        approved_count = F.count_if(F.upper("status") == APPROVED)
        avg_ticket = (revenue / sale_count).cast(MONEY)
        return (
            df.groupBy(TENANT)
            .agg(sale_count, revenue, avg_ticket, approved_count)
            .toDF(TENANT, *column_names)
        )

    overall_df = aggregate_kpis(
        sales, "qtd_vendas", "receita_bruta", "ticket_medio", "qtd_aprovadas"
    )
    recent_df = aggregate_kpis(
        sales_recent(sales, limit),
        "listed_vendas",
        "listed_receita",
        "listed_ticket",
        "listed_aprovadas",
    )
    tenants_df = registry.select(F.col("id").alias(TENANT))
    return (
        overall_df.join(recent_df, TENANT, "left")
        .join(tenants_df, TENANT, "full_outer")
        .fillna(0)
    )


def customer_counts(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct customers over a tenant and month cube, where a null key marks a total.

    One HyperLogLog sketch per tenant and month is merged into the coarser levels, so the sales
    are scanned once. With ``2**precision`` registers the default has a standard error of 0.8%.
    """
    customer_hash = F.xxhash64(TENANT, "cliente_id")
    monthly_df = (
        sales.where(F.col("data_venda").isNotNull() & F.col("cliente_id").isNotNull())
        .groupBy(TENANT, F.trunc("data_venda", "month").alias("mes"))
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg(customer_hash, precision).alias("customers"),
        )
    )
    return monthly_df.cube(TENANT, "mes").agg(
        F.sum("sales").alias("qtd_vendas"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("qtd_clientes"),
    )
