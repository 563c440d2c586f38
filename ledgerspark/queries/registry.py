"""Queries that read and modify the tenant registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.crypto import MasterKey
from ledgerspark.functions.money import or_zero
from ledgerspark.operators.frames import union_all
from ledgerspark.operators.registry import ACCEPTED, CREATED, evaluate_sync_requests
from ledgerspark.operators.tenancy import count_rows_per_tenant
from ledgerspark.plans import tenants
from ledgerspark.plans.credentials import Vault
from ledgerspark.queries.context import (
    NOW,
    DataSource,
    read,
    read_all,
    create_scratch_warehouse,
)
from ledgerspark.reports import tenants as reports
from ledgerspark.sources.service import encrypt_grants
from ledgerspark.tables import (
    INSTALLMENTS,
    REGISTRY,
    TENANT,
    TENANT_TABLES,
    TENANT_REQUESTS,
    TOKEN_GRANTS,
)

_CONTACT_COLUMNS = ("nome", "cnpj", "email_contato")
_SCHEDULE_COLUMNS = ("sync_ativo", "sync_frequencia_min")


def tenants_due(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Return the tenants due for a scheduled sync, longest waiting first."""
    return reports.tenants_due(read(spark, data, REGISTRY), now)


def credential_status(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Return the status of each tenant's access token."""
    return reports.credential_status(read(spark, data, REGISTRY), now)


def sync_eligibility(spark: SparkSession, data: DataSource) -> DataFrame:
    """Check whether each manual sync request would be accepted, without running it."""
    return evaluate_sync_requests(*read_all(spark, data, TENANT_REQUESTS, REGISTRY))


def tenant_list(
    spark: SparkSession,
    data: DataSource,
    active_only: bool = False,
    tenant: str | None = None,
) -> DataFrame:
    """List registered tenants by name, excluding secrets."""
    return reports.tenant_list(read(spark, data, REGISTRY), active_only, tenant)


def tenant_overview(spark: SparkSession, data: DataSource) -> DataFrame:
    """List active tenants by name, with their ledger sizes."""
    return reports.tenant_overview(*read_all(spark, data, REGISTRY, INSTALLMENTS))


def tenant_insert(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Apply the create requests and return each with its outcome and any inserted tenant row."""
    warehouse = create_scratch_warehouse(spark, data)
    results = tenants.create_tenants(warehouse, read(spark, data, TENANT_REQUESTS), now)
    outcomes = results.select("request_id", "outcome", F.col(TENANT).alias("id"))
    created = outcomes.join(warehouse.read(REGISTRY), "id")
    return union_all([created, outcomes.where(F.col("outcome") != CREATED)]).select(
        *outcomes.columns, *_CONTACT_COLUMNS, "ativo", *_SCHEDULE_COLUMNS, "criado_em"
    )


def tenant_update(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Apply the update requests and return the registry with accepted counts per tenant."""
    warehouse = create_scratch_warehouse(spark, data)
    results = tenants.update_tenants(warehouse, read(spark, data, TENANT_REQUESTS), now)
    accepted_counts = count_rows_per_tenant(
        results.where(F.col("outcome") == ACCEPTED), "accepted"
    )
    return (
        warehouse.read(REGISTRY)
        .join(accepted_counts.withColumnRenamed(TENANT, "id"), "id", "left")
        .select(
            "id",
            *_CONTACT_COLUMNS,
            *_SCHEDULE_COLUMNS,
            "atualizado_em",
            or_zero("accepted").alias("accepted"),
        )
    )


def tenant_deactivate(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Apply the deactivate requests and return the updated registry."""
    warehouse = create_scratch_warehouse(spark, data)
    tenants.deactivate_tenants(warehouse, read(spark, data, TENANT_REQUESTS), now)
    return warehouse.read(REGISTRY).select(
        "id", "nome", "ativo", "sync_ativo", "atualizado_em"
    )


def tenant_purge(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Apply the purge requests and return each table's row counts before and after."""
    warehouse = create_scratch_warehouse(spark, data)
    tables = (REGISTRY, *TENANT_TABLES)

    def read_tenant_ids(alias: str) -> list[DataFrame]:
        return [
            warehouse.read(t).selectExpr(
                f"'{t.name}' AS table_name", f"{t.bucket_by} AS {alias}"
            )
            for t in tables
        ]

    ids_before = read_tenant_ids("before")
    tenants.purge_tenants(warehouse, read(spark, data, TENANT_REQUESTS), now)
    names = spark.range(1).select(
        F.explode(F.lit([t.name for t in tables])).alias("table_name")
    )
    return (
        union_all([names, *ids_before, *read_tenant_ids("after")])
        .groupBy("table_name")
        .agg(
            F.count("before").alias("rows_before"),
            (F.count("before") - F.count("after")).alias("rows_removed"),
            F.count("after").alias("rows_after"),
            F.count_distinct("after").alias("tenants_after"),
        )
    )


def store_tokens(
    spark: SparkSession,
    data: DataSource,
    master_key: str | bytes | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Encrypt and store the granted tokens, then return digests of the decrypted registry values.

    A random key is used if ``master_key`` is not provided.
    """
    key = MasterKey(spark, master_key) if master_key else MasterKey.random(spark)
    warehouse = create_scratch_warehouse(spark, data)
    encrypted_grants = encrypt_grants(read(spark, data, TOKEN_GRANTS), key)
    stored_grants = Vault(warehouse).store(encrypted_grants, now)
    refresh_digest = F.when(
        F.col("new_refresh_token"), key.fingerprint("refresh_token_enc")
    )
    return stored_grants.join(warehouse.read(REGISTRY), "id").select(
        F.col("id").alias(TENANT),
        key.fingerprint("access_token_enc").alias("access_sha256"),
        refresh_digest.alias("refresh_sha256"),
        "access_token_expira",
        F.col("refresh_token_enc").isNotNull().alias("tem_refresh_token"),
    )
