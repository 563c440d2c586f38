"""Queries that ingest recorded API pages and feed records into staging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.feeds import INSTALLMENT_FEED, FEEDS, LEDGER_FEEDS, PaginationConfig
from ledgerspark.functions.documents import (
    get_field,
    to_json_text,
    parse_json_column,
    record_id,
)
from ledgerspark.operators import staging
from ledgerspark.operators.merge import latest_per_key
from ledgerspark.plans.run_log import RunLog
from ledgerspark.plans.staging import stage_children, stage_pages, stage_records
from ledgerspark.queries.context import (
    NOW,
    TODAY,
    DataSource,
    largest_tenant,
    read,
    create_scratch_warehouse,
)
from ledgerspark.session import new_scratch_path
from ledgerspark.sources import landing
from ledgerspark.sources.pages import PagedReader, RecordedSource, explode_page_records
from ledgerspark.tables import (
    API_PAGES,
    FEED_KEY,
    FEED_RECORDS,
    OTHER_ENDPOINTS,
    POSITION,
    RECORD_KEY,
    RUN_LOG,
    SCAN_KEY,
    STAGING,
    TENANT,
)

_STAGED_COLUMNS = (*RECORD_KEY, "payload", "sincronizado_em")


def _read_versions(spark: SparkSession, data: DataSource) -> DataFrame:
    return staging.payloads_to_versions(read(spark, data, FEED_RECORDS))


def paged_scan(
    spark: SparkSession,
    data: DataSource,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Return each recorded scan's status and its request, page and record counts.

    ``pagination`` sets the first page, page size and attempt limit. The recording replaces
    ``sources.live.Fetcher``, which lands the same rows from the API and waits between attempts.
    """
    attempts = read(spark, data, API_PAGES).where(F.col("endpoint") != INSTALLMENT_FEED)
    scans = PagedReader(attempts, pagination).scans()
    return scans.select(*SCAN_KEY, "status", "requests", "pages_read", "records_read")


def unwrap_envelope(spark: SparkSession, data: DataSource) -> DataFrame:
    """Extract every record and its ID from the successful page responses."""
    ok_pages = read(spark, data, API_PAGES).where(F.col("http_status") < 400)
    return explode_page_records(
        latest_per_key(ok_pages, API_PAGES.key, ["fetched_at"])
    ).select(
        TENANT,
        "endpoint",
        "run_id",
        "scan_no",
        "page_no",
        "attempt",
        "pos",
        record_id(F.col("document")).alias("id_externo"),
        to_json_text("document").alias("payload"),
    )


def feed_union(
    spark: SparkSession, data: DataSource, endpoints: Sequence[str] = FEEDS
) -> DataFrame:
    """Union the records of all successful feeds, tagged with endpoint and position."""
    attempts = read(spark, data, API_PAGES).where(F.col("endpoint").isin(*endpoints))
    records = PagedReader(
        latest_per_key(attempts, API_PAGES.key, ["fetched_at"])
    ).feed_records()
    derived_columns = {
        "landed_at": F.col("fetched_at"),
        "payload": to_json_text("document"),
    }
    return FEED_RECORDS.conform(records.withColumns(derived_columns))


def sync_log(spark: SparkSession, data: DataSource) -> DataFrame:
    """Log the outcome of every recorded feed and return the run log."""
    warehouse = create_scratch_warehouse(spark, data, seeded=False)
    attempts = read(spark, data, API_PAGES)
    RunLog(warehouse, attempts).record(PagedReader(attempts).feeds)
    return warehouse.read(RUN_LOG).select(
        *FEED_KEY, "status", "registros", "mensagem_erro"
    )


def scan_ledger_window(
    spark: SparkSession,
    data: DataSource,
    as_of: date = TODAY,
    due_from: date | None = None,
    due_to: date | None = None,
) -> DataFrame:
    """Land the feed records as JSON files and return the ledger entries in a due date range."""
    landing_dir = new_scratch_path(spark, "landing")
    landing.land_records(read(spark, data, FEED_RECORDS), landing_dir)
    landed_records = landing.read_landed(spark, landing_dir, LEDGER_FEEDS)
    return landing.ledger_window(landed_records, as_of, due_from, due_to).distinct()


def scan_staging(
    spark: SparkSession,
    data: DataSource,
    tenant: str | None = None,
    endpoints: Sequence[str] = LEDGER_FEEDS,
) -> DataFrame:
    """Write staging in buckets and return one tenant's rows for the given endpoints.

    Defaults to the tenant with the most staged records.
    """
    warehouse = create_scratch_warehouse(spark, data)
    warehouse.rewrite(STAGING)
    if tenant is None:
        tenant = largest_tenant(warehouse.read(STAGING))
    bucket = warehouse.partitions(STAGING).of_tenant(tenant)
    tenant_rows = STAGING.of_tenant(bucket.read([*endpoints, OTHER_ENDPOINTS]), tenant)
    return tenant_rows.where(F.col("endpoint").isin(*endpoints)).select(
        *_STAGED_COLUMNS
    )


def payload_hash(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every feed record with its ID, content hash and occurrence count."""
    return staging.count_duplicates(_read_versions(spark, data))


def detect_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the changes that merging the feed records would make to staging."""
    return staging.detect_changes(
        read(spark, data, STAGING), _read_versions(spark, data)
    )


def record_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the version history of every feed record."""
    return staging.record_history(_read_versions(spark, data))


def stage_upsert(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Merge the feed records into staging and return the resulting table."""
    warehouse = create_scratch_warehouse(spark, data)
    stage_records(warehouse, read(spark, data, FEED_RECORDS), now)
    return warehouse.read(STAGING).select(*_STAGED_COLUMNS)


def stage_feeds(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Merge every successful recorded feed into staging, and log all feeds.

    Returns the resulting table. Rows written by this load include their position in the feed.
    """
    warehouse = create_scratch_warehouse(spark, data)
    attempts = read(spark, data, API_PAGES)
    stage_pages(warehouse, attempts, now)
    return warehouse.read(STAGING).select(*_STAGED_COLUMNS, *POSITION)


def expand_installments(
    spark: SparkSession, data: DataSource, now: datetime = NOW
) -> DataFrame:
    """Stage the recorded child installments of staged payables and receivables.

    Returns the latest version of each installment.
    """
    warehouse = create_scratch_warehouse(spark, data)
    attempts = read(spark, data, API_PAGES)
    children = stage_children(warehouse, attempts, RecordedSource(attempts), now)
    document = parse_json_column("payload")
    return staging.latest_versions(children).select(
        TENANT,
        "id_externo",
        get_field(document, "_evento_id").alias("evento_id"),
        get_field(document, "_evento_tipo").alias("evento_tipo"),
        "run_id",
        "payload",
    )
