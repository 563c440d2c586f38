"""Run log and data quality queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.queries.context import NOW, DataSource, read, read_all
from ledgerspark.reports import quality, runs
from ledgerspark.tables import (
    ACCOUNTS,
    CATEGORIES,
    COST_CENTERS,
    INSTALLMENTS,
    REGISTRY,
    RUN_LOG,
    STAGING,
    TENANT_TABLES,
    TENANT_REQUESTS,
)


def sync_history(spark: SparkSession, data: DataSource, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` run log entries for each tenant."""
    return runs.sync_history(read(spark, data, RUN_LOG), limit)


def sync_summary(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest outcome of each feed, with one row per tenant."""
    return runs.sync_summary(read(spark, data, RUN_LOG))


def sync_failure_streaks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each streak of two or more consecutive feed failures and its recovery time."""
    return runs.failure_streaks(read(spark, data, RUN_LOG))


def feed_freshness(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Return the last successful sync of each scheduled feed and whether the feed is stale."""
    return runs.feed_freshness(*read_all(spark, data, REGISTRY, RUN_LOG), now)


def check_constraints(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find pending records and requests that violate a key, unique or not-null constraint."""
    input_dfs = read_all(spark, data, STAGING, REGISTRY, TENANT_REQUESTS)
    return quality.constraint_violations(*input_dfs)


def check_orphans(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find unregistered tenants that have rows in the run log, staging or the mart."""
    tables = {table.name: read(spark, data, table) for table in TENANT_TABLES}
    return quality.find_orphan_tenants(read(spark, data, REGISTRY), tables)


def check_dimensions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find category, cost center and account keys in installments that have no dimension row."""
    mart_dfs = read_all(spark, data, INSTALLMENTS, CATEGORIES, COST_CENTERS, ACCOUNTS)
    return quality.missing_dimensions(*mart_dfs)


def mart_reconciliation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the installments that differ between staging and the mart for each tenant."""
    return quality.mart_reconciliation(*read_all(spark, data, STAGING, INSTALLMENTS))


def payload_field_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Profile the payload fields and JSON types found in each feed."""
    return quality.payload_field_profile(read(spark, data, STAGING))
