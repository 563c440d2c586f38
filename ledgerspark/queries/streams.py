"""Replay the export through the streaming jobs in several batches, with a restart in between."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.feeds import SUCCESS
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.plans.mart import MartOutcome, mart_summary
from ledgerspark.queries.context import NOW, DataSource, read, create_scratch_warehouse
from ledgerspark.session import new_scratch_path
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.cash_flow import CashFlowStream
from ledgerspark.streaming.health import HealthStream
from ledgerspark.streaming.pages import PageStream
from ledgerspark.streaming.runner import StreamJob
from ledgerspark.streaming.staging import MartStream, StagingStream
from ledgerspark.tables import (
    CASH_FLOW,
    CLOSED_FEEDS,
    FEED_RECORDS,
    PAYLOAD_REJECTS,
    POSITION,
    RECORD_KEY,
    STAGING,
    SYNC_HEALTH,
    TENANT,
)


def _replay_stream(
    spark: SparkSession,
    data: DataSource,
    job_cls: type[StreamJob],
    seeded: bool,
    now: datetime = NOW,
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data, seeded)
    source_df = read(spark, data, job_cls.landed_table)
    job_cls(warehouse, lambda: now).replay(source_df, new_scratch_path(spark, "stream"))
    return warehouse


def stream_pages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Stream the recorded API pages into staging and return the committed feeds."""
    feeds = _replay_stream(spark, data, PageStream, seeded=False).read(CLOSED_FEEDS)
    return feeds.where(F.col("status") == SUCCESS).drop("status")


def stream_staging(spark: SparkSession, data: DataSource) -> DataFrame:
    """Upsert streamed feed records into staging and return the final table."""
    staging = _replay_stream(spark, data, StagingStream, seeded=True).read(STAGING)
    return staging.select(*RECORD_KEY, "payload", *POSITION)


def stream_mart(spark: SparkSession, data: DataSource) -> DataFrame:
    """Refresh the mart from streamed records and return each tenant's totals.

    Totals are null for tenants whose refresh was blocked by rejected payloads.
    """
    warehouse = _replay_stream(spark, data, MartStream, seeded=True)
    tenants = TenantSet(read(spark, data, FEED_RECORDS))
    outcome = MartOutcome(tenants, tenants.without(warehouse.read(PAYLOAD_REJECTS)))
    count_columns = ("qtd_categorias", "qtd_parcelas", "qtd_vendas")
    metric_columns = (*count_columns, "valor_previsto", "valor_pago", "valor_total")
    is_refreshed = F.col("mart") == SUCCESS
    return tenants.keep(mart_summary(warehouse.read, outcome.statuses())).select(
        TENANT,
        "mart",
        *(F.when(is_refreshed, F.col(name)).alias(name) for name in metric_columns),
    )


def stream_cash_flow(spark: SparkSession, data: DataSource) -> DataFrame:
    """Update daily cash flow from streamed records and return the final table."""
    return _replay_stream(spark, data, CashFlowStream, seeded=False).read(CASH_FLOW)


def stream_sync_health(spark: SparkSession, data: DataSource) -> DataFrame:
    """Update hourly feed health from streamed log entries and return the final table."""
    return _replay_stream(spark, data, HealthStream, seeded=False).read(SYNC_HEALTH)
