"""Data quality checks for constraints that Parquet cannot enforce and drift between layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import INSTALLMENT_FEED, LEDGER_FEEDS
from ledgerspark.functions.documents import (
    get_field,
    to_json_text,
    json_type,
    members,
    parse_json_column,
)
from ledgerspark.functions.money import safe_ratio, total
from ledgerspark.operators.frames import lookup_join, union_all
from ledgerspark.operators.mapping import find_colliding_ids
from ledgerspark.operators.mart_mappings import INSTALLMENT
from ledgerspark.operators.merge import full_outer_join_by_key
from ledgerspark.operators.registry import filter_requests_by_action
from ledgerspark.tables import TENANT

_RECONCILED_COLUMNS = (
    "data_vencimento",
    "data_pagamento",
    "valor_previsto",
    "valor_pago",
    "status",
    "categoria_id",
)


def constraint_violations(
    staging: DataFrame, registry: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the key, unique and not-null violations that loading the pending data would cause."""
    parent_id = get_field(parse_json_column("payload"), "_evento_id")
    missing_parent_df = staging.where(F.col("endpoint") == INSTALLMENT_FEED).where(
        parent_id.isNull()
    )
    missing_name_df = filter_requests_by_action(requests, "create", "update").where(
        F.col("nome").isNull()
    )
    duplicate_tax_ids_df = (
        union_all(
            df.select("cnpj")
            for df in (registry, filter_requests_by_action(requests, "create"))
        )
        .where(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    violations = {
        "installment_key": find_colliding_ids(staging, LEDGER_FEEDS).drop("endpoints"),
        "event_required": missing_parent_df.selectExpr(TENANT, "id_externo", "1"),
        "tax_id_unique": duplicate_tax_ids_df.selectExpr("NULL", "cnpj", "row_count"),
        "name_required": missing_name_df.selectExpr(TENANT, "string(request_id)", "1"),
    }
    return union_all(
        df.select(F.lit(rule), "*").toDF("rule_name", TENANT, "offender", "row_count")
        for rule, df in violations.items()
    )


def find_orphan_tenants(
    registry: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per table and tenant for tenants that are missing from the registry."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("table_name"), TENANT)
        for name, df in tables.items()
    )
    counts_df = tagged_df.groupBy("table_name", TENANT).agg(
        F.count("*").alias("orphan_rows")
    )
    return counts_df.join(registry, F.col(TENANT) == F.col("id"), "left_anti")


def missing_dimensions(
    installments: DataFrame,
    categories: DataFrame,
    cost_centers: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Find category, cost center and account ids in installments that have no dimension row.

    Reports either omit these amounts or show them without a name.
    """
    dimension_ids = {
        "categoria_id": categories.select(TENANT, "categoria_id"),
        "centro_custo_id": cost_centers.select(TENANT, "centro_id"),
        "conta_id": accounts.select(TENANT, "conta_id"),
    }
    join_keys = [TENANT, "column_name", "missing_id"]
    known_ids_df = union_all(
        ids_df.toDF(TENANT, "missing_id").withColumn("column_name", F.lit(column))
        for column, ids_df in dimension_ids.items()
    )
    return (
        installments.unpivot(
            [TENANT, "valor_previsto"], list(dimension_ids), *join_keys[1:]
        )
        .where(F.col("missing_id").isNotNull())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("qtd_parcelas"),
            total("valor_previsto").alias("valor_previsto"),
        )
        .join(known_ids_df, join_keys, "left_anti")
    )


def mart_reconciliation(staging: DataFrame, installments: DataFrame) -> DataFrame:
    """Reconcile each tenant's mart installments against those derived from staging."""
    join_keys = [TENANT, "tipo", "parcela_id"]
    expected_df = INSTALLMENT.rows(staging).select(*join_keys, *_RECONCILED_COLUMNS)
    mart_row, staging_row = F.col("old"), F.col("new")
    return (
        full_outer_join_by_key(
            installments.select(*join_keys, *_RECONCILED_COLUMNS),
            expected_df,
            join_keys,
        )
        .groupBy(TENANT)
        .agg(
            F.count_if(mart_row.isNull()).alias("only_staging"),
            F.count_if(staging_row.isNull()).alias("only_mart"),
            F.count_if(mart_row != staging_row).alias("differing"),
            F.count_if(mart_row == staging_row).alias("agreeing"),
            total("new.valor_previsto").alias("previsto_staging"),
            total("old.valor_previsto").alias("previsto_mart"),
        )
    )


def payload_field_profile(staging: DataFrame) -> DataFrame:
    """Profile each feed's top-level payload fields by JSON type and frequency."""
    fields_df = staging.select(
        TENANT,
        "endpoint",
        F.explode(members(parse_json_column("payload"))).alias("member_name", "value"),
    ).withColumn("text", to_json_text("value"))
    group_keys = ["endpoint", "member_name", "json_type"]
    profile_df = (
        fields_df.withColumn("json_type", json_type(F.col("text")))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct(TENANT).alias("tenant_count"),
            F.count_if(F.col("text").isin('""', "[]", "{}")).alias("empty_count"),
        )
    )
    endpoint_counts_df = staging.groupBy("endpoint").agg(F.count("*").alias("records"))
    return (
        lookup_join(profile_df, endpoint_counts_df, ["endpoint"])
        .withColumn("record_share", safe_ratio(F.col("record_count"), F.col("records")))
        .drop("records")
    )
