"""Queries that build the mart from staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.feeds import ACCOUNT_FEED, CATEGORY_FEED
from ledgerspark.operators import mart_mappings as mappings
from ledgerspark.operators.frames import union_all
from ledgerspark.plans import mart
from ledgerspark.queries.context import DataSource, read, create_scratch_warehouse
from ledgerspark.tables import INSTALLMENTS, PAYLOAD_REJECTS, RECORD_KEY, SALES, STAGING


def _refresh_and_summarize(
    spark: SparkSession, data: DataSource, load_specs: Sequence[mart.LoadSpec]
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data)
    outcome = mart.refresh_mart(warehouse, loads=load_specs)
    return mart.mart_summary(warehouse.read, outcome.statuses()).drop("valor_pago")


def _upsert_and_read(
    spark: SparkSession, data: DataSource, load_spec: mart.LoadSpec
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data)
    mart.upsert_table(warehouse, load_spec)
    return warehouse.read(load_spec.table)


def build_mart(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert the dimensions, overwrite the facts, and return each tenant's status and totals.

    Tenants with rejected records (status ``error``) or no staged data (status ``untouched``) keep
    their existing mart rows.
    """
    return _refresh_and_summarize(spark, data, mart.FULL_REFRESH)


def build_mart_incremental(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert dimensions and facts without deletes and return each tenant's status and totals."""
    return _refresh_and_summarize(spark, data, mart.INCREMENTAL_REFRESH)


def payload_rejects(spark: SparkSession, data: DataSource) -> DataFrame:
    """Quarantine and return the staged values and keys that would block a tenant's mart refresh."""
    warehouse = create_scratch_warehouse(spark, data)
    warehouse.replace(PAYLOAD_REJECTS, mart.find_rejects(warehouse.read(STAGING)))
    return warehouse.read(PAYLOAD_REJECTS)


def dim_category(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert the staged categories and return the dimension table."""
    return _upsert_and_read(spark, data, mart.CATEGORY_UPSERT)


def dim_cost_center(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert the staged cost centers and return the dimension table."""
    return _upsert_and_read(spark, data, mart.COST_CENTER_UPSERT)


def dim_account(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert the staged accounts and return the dimension table."""
    return _upsert_and_read(spark, data, mart.ACCOUNT_UPSERT)


def fact_upsert(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert the staged payables and receivables and return the fact table."""
    return _upsert_and_read(spark, data, mart.INSTALLMENT_UPSERT)


def fact_sale_accrual(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert the staged sales, parsed like receivables, and return the fact table."""
    return _upsert_and_read(spark, data, mart.ACCRUAL_SALE_UPSERT)


def fact_replace(spark: SparkSession, data: DataSource) -> DataFrame:
    """Overwrite tenants' installments in a materialized copy of the fact table and return it."""
    warehouse = create_scratch_warehouse(spark, data)
    warehouse.rewrite(INSTALLMENTS)
    mart.refresh_mart(warehouse, loads=[mart.INSTALLMENT_REPLACE])
    return warehouse.read(INSTALLMENTS)


def fact_installment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the staged payables and receivables into typed installment rows."""
    return INSTALLMENTS.conform(mappings.INSTALLMENT.rows(read(spark, data, STAGING)))


def fact_sale(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the staged sales into typed rows."""
    return SALES.conform(mappings.SALE.rows(read(spark, data, STAGING)))


def fact_installment_flat(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the staged child installments into typed rows."""
    return INSTALLMENTS.conform(
        mappings.FLAT_INSTALLMENT.rows(read(spark, data, STAGING))
    )


def fact_sale_flat(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the staged sales using the flat field mapping."""
    return mappings.FLAT_SALE.rows(read(spark, data, STAGING))


def dim_flat(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the staged categories and accounts using the flat field mappings."""
    staging = read(spark, data, STAGING)
    categories = mappings.FLAT_CATEGORY.rows(staging).withColumns(
        {"endpoint": F.lit(CATEGORY_FEED), "id_externo": F.col("categoria_id")}
    )
    accounts = mappings.FLAT_ACCOUNT.rows(staging).withColumns(
        {"endpoint": F.lit(ACCOUNT_FEED), "id_externo": F.col("conta_id")}
    )
    dimensions = union_all([categories, accounts])
    return dimensions.select(*RECORD_KEY, "nome", "tipo", "saldo_inicial", "ativo")
