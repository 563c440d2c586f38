"""End-to-end syncs from the recorded API pages."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.feeds import INSTALLMENT_FEED
from ledgerspark.operators.tenancy import TenantSet, count_rows_per_tenant
from ledgerspark.plans.sync import FLAT, STANDARD, Step, Sync, SyncProfile, SyncStopped
from ledgerspark.queries.context import (
    NOW,
    DataSource,
    largest_tenant,
    read,
    create_scratch_warehouse,
)
from ledgerspark.sources.pages import RecordedSource
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    API_PAGES,
    INSTALLMENTS,
    REGISTRY,
    RUN_LOG,
    SALES,
    STAGING,
    TENANT,
    TENANT_TABLES,
    TENANT_REQUESTS,
)


def _build_sync(
    spark: SparkSession, data: DataSource, profile: SyncProfile = STANDARD
) -> Sync:
    source = RecordedSource(read(spark, data, API_PAGES))
    return Sync(create_scratch_warehouse(spark, data), source, profile)


def sync_due_tenants(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Run the scheduled sync for all due tenants.

    Stages and logs their feeds, refreshes their mart and updates their last sync timestamp.
    Returns a summary for each due tenant, read from the written tables.
    """
    summary = _build_sync(spark, data).due_tenants(now).summary()
    return summary.select(
        TENANT,
        "feeds_ok",
        "feeds_failed",
        "staged_written",
        "mart",
        "qtd_parcelas",
        "valor_previsto",
        "qtd_vendas",
        "valor_total",
        "ultimo_sync_em",
    )


def sync_one_tenant(
    spark: SparkSession,
    data: DataSource,
    tenant: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Sync one tenant (by default the largest registered one) and return its installments."""
    sync = _build_sync(spark, data)
    if tenant is None:
        tenant = largest_tenant(
            sync.warehouse.read(STAGING), sync.warehouse.read(REGISTRY)
        )
    sync.one_tenant(tenant, now)
    return sync.warehouse.read(INSTALLMENTS, tenant)


def sync_on_demand(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Process the manual sync requests and return each request with its outcome."""
    results = _build_sync(spark, data).requested(
        read(spark, data, TENANT_REQUESTS), now
    )
    return results.select(
        "request_id",
        TENANT,
        "outcome",
        "feeds_failed",
        "mart",
        "qtd_parcelas",
        "qtd_vendas",
    )


def sync_child_installments(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Sync each recorded tenant's flat payloads and child installments, and return its totals."""
    sync = _build_sync(spark, data, FLAT)
    summary = sync.tenants(TenantSet(read(spark, data, API_PAGES)), now).summary()
    child_records = sync.warehouse.read(STAGING).where(
        F.col("endpoint") == INSTALLMENT_FEED
    )
    return _with_counts(summary, staged_children=child_records).select(
        TENANT,
        "mart",
        "staged_children",
        "qtd_parcelas",
        "qtd_vendas",
        "valor_previsto",
        "valor_total",
    )


def sync_restart(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Simulate crash recovery of the scheduled sync.

    The sync stops after staging, then after the mart refresh, and finally runs to completion.
    Each run reopens the warehouse and relies only on persisted state. Returns each registered
    tenant's final row counts and last sync timestamp.
    """
    warehouse = create_scratch_warehouse(spark, data)
    warehouse.rewrite(REGISTRY, *TENANT_TABLES)
    source = RecordedSource(read(spark, data, API_PAGES))
    for last_step in Step:
        with suppress(SyncStopped):
            Sync(
                Warehouse(spark, warehouse.root), source, stop_after=last_step
            ).due_tenants(now)

    staging = warehouse.read(STAGING)
    dfs_to_count = {
        "staged_rows": staging,
        "staged_now": staging.where(F.col("sincronizado_em") == now),
        "log_rows": warehouse.read(RUN_LOG),
        "qtd_parcelas": warehouse.read(INSTALLMENTS),
        "qtd_vendas": warehouse.read(SALES),
    }
    registry = warehouse.read(REGISTRY).withColumnRenamed("id", TENANT)
    return _with_counts(registry, **dfs_to_count).select(
        TENANT, *dfs_to_count, "ultimo_sync_em"
    )


def _with_counts(tenants: DataFrame, **tables: DataFrame) -> DataFrame:
    counts = (count_rows_per_tenant(df, name) for name, df in tables.items())
    joined = reduce(
        lambda left, right: left.join(right, TENANT, "left"), counts, tenants
    )
    return joined.fillna(0, list(tables))
