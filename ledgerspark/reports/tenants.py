"""Tenant registry reports. None of them exposes secrets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import or_zero
from ledgerspark.operators.ordering import number_rows
from ledgerspark.operators.registry import credential, has_refresh_token, is_due
from ledgerspark.operators.tenancy import count_rows_per_tenant
from ledgerspark.tables import TENANT


def tenants_due(registry: DataFrame, now: datetime) -> DataFrame:
    """Return the tenants due for a sync, least recently synced first."""
    due_df = registry.where(is_due(now)).select("id", "nome", "ultimo_sync_em")
    last_synced_at = F.coalesce("ultimo_sync_em", F.timestamp_seconds(F.lit(0)))
    return number_rows(due_df, [], [last_synced_at, "id"])


def credential_status(registry: DataFrame, now: datetime) -> DataFrame:
    """Report whether each tenant's access token is valid, refreshable or needs reauthorization."""
    return registry.select(
        "id", "access_token_expira", credential(now).alias("credential")
    )


def tenant_list(
    registry: DataFrame, active_only: bool = False, tenant: str | None = None
) -> DataFrame:
    """List tenants by name, optionally filtered to active tenants or a single tenant."""
    if active_only:
        registry = registry.where("ativo")
    if tenant is not None:
        registry = registry.where(F.col("id") == tenant)
    listing_df = registry.select(
        "id",
        "nome",
        "cnpj",
        "email_contato",
        "ativo",
        "sync_ativo",
        "sync_frequencia_min",
        has_refresh_token().alias("tem_refresh_token"),
        "ultimo_sync_em",
    )
    return number_rows(listing_df, [], ["nome", "id"])


def tenant_overview(registry: DataFrame, installments: DataFrame) -> DataFrame:
    """List active tenants by name, with their last sync time and installment count."""
    counts_df = count_rows_per_tenant(installments, "qtd_parcelas").withColumnRenamed(
        TENANT, "id"
    )
    overview_df = (
        registry.where("ativo")
        .join(counts_df, "id", "left")
        .select(
            "id",
            "nome",
            "cnpj",
            has_refresh_token().alias("tem_token"),
            "ultimo_sync_em",
            or_zero("qtd_parcelas").alias("qtd_parcelas"),
        )
    )
    return number_rows(overview_df, [], ["nome", "id"])
