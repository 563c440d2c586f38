"""Load records, API pages and child installments into staging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import INSTALLMENT_FEED, LEDGER_FEEDS, SUCCESS, PaginationConfig
from ledgerspark.functions.documents import ID_FIELDS
from ledgerspark.operators.frames import lookup_join, union_all
from ledgerspark.operators.staging import (
    apply_changes,
    documents_to_versions,
    payloads_to_versions,
    staging_changes,
)
from ledgerspark.operators.tenancy import KeySet, TenantSet
from ledgerspark.plans.run_log import RunLog
from ledgerspark.session import checkpoint
from ledgerspark.sources.children import child_versions, parent_entries
from ledgerspark.sources.pages import PagedReader, PageSource
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import FEED_KEY, POSITION, RECORD_KEY, RUN_LOG, STAGING, TENANT


def stage_versions(
    warehouse: Warehouse,
    versions: DataFrame,
    feeds: DataFrame,
    now: datetime,
    track_position: bool = False,
) -> None:
    """Merge record versions into staging.

    ``feeds`` must cover every tenant and endpoint in ``versions``. Only existing rows for those
    feeds are compared (see ``staging_changes``), and only partitions with changes are rewritten.
    The write shuffles each existing row at most once.
    """
    feed_keys = KeySet(feeds.select(TENANT, "endpoint"))
    filter_keys = feed_keys if feed_keys.is_broadcast else TenantSet(feed_keys.keys)
    existing = filter_keys.narrow(warehouse.partitions(STAGING, feed_keys).read())
    detected_changes = staging_changes(existing, versions, track_position)
    changes, changed_keys = KeySet.along_with(detected_changes, RECORD_KEY)
    if changed_keys:
        partitions = warehouse.partitions(STAGING, changed_keys)
        partitions.merge(filter_keys, changes, partial(apply_changes, now=now))


def stage_records(
    warehouse: Warehouse,
    records: DataFrame,
    now: datetime,
    track_position: bool = False,
) -> None:
    """Merge records already extracted from API pages (``FEED_RECORDS`` schema) into staging."""
    stage_versions(
        warehouse, payloads_to_versions(records), records, now, track_position
    )


def stage_pages(
    warehouse: Warehouse,
    attempts: DataFrame,
    now: datetime,
    pagination: PaginationConfig = PaginationConfig(),
    id_fields: Sequence[str] = ID_FIELDS,
) -> DataFrame:
    """Merge the successful feeds in ``attempts`` into staging, then log each feed's outcome.

    Feeds already logged as successful are skipped. All others are reprocessed, so late-arriving
    pages are still loaded. Returns the outcomes of the processed feeds.
    """
    run_log = RunLog(warehouse, attempts)
    successes, loaded_keys = KeySet.along_with(run_log.successes(), FEED_KEY)
    reader = PagedReader(
        _filter_pending_attempts(attempts, loaded_keys), pagination, id_fields
    )
    feeds = reader.feeds.join(successes, list(FEED_KEY), "left_anti")
    versions = documents_to_versions(reader.feed_records(), id_fields)
    stage_versions(
        warehouse, versions, reader.feeds.where(F.col("status") == SUCCESS), now
    )
    run_log.record(feeds)
    return feeds


def _filter_pending_attempts(attempts: DataFrame, loaded_keys: KeySet) -> DataFrame:
    """Return the request attempts for feeds that have not been loaded yet.

    After a restart, nearly all feeds are already loaded. If there are too many to broadcast, find
    the pending feeds using only the key columns to avoid shuffling page bodies that get discarded.
    """
    if loaded_keys.is_broadcast:
        return loaded_keys.drop(attempts)
    feed_key = F.to_json(F.struct(*FEED_KEY)).alias("_feed")
    pending_keys = KeySet(loaded_keys.drop(attempts.select(*FEED_KEY)).select(feed_key))
    return pending_keys.keep(attempts.select("*", feed_key)).drop("_feed")


def stage_children(
    warehouse: Warehouse,
    runs: DataFrame,
    source: PageSource,
    now: datetime,
    pagination: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Stage the child installments of staged payables and receivables.

    ``runs`` holds the tenant and ``run_id`` of each run. Each run gets one log entry, marked
    successful even if requests for some parents failed. Returns all child record versions read.
    """
    tenants = TenantSet(runs)
    entries = tenants.keep(warehouse.partitions(STAGING, tenants).read(LEDGER_FEEDS))
    parents = parent_entries(entries)
    attempts = source.child_tries(tenants, parents)
    children = checkpoint(child_versions(parents, attempts, pagination))
    stage_versions(warehouse, children, children, now)

    run_key = [TENANT, "run_id"]
    child_positions = children.select(TENANT, *POSITION).distinct()
    feeds = (
        union_all(
            [
                child_positions,
                attempts.select(*run_key, "fetched_at"),
                runs.select(*run_key),
            ]
        )
        .groupBy(*run_key)
        .agg(
            F.count("pos").alias("registros"),
            F.nvl(F.min("fetched_at"), F.lit(now)).alias("iniciado_em"),
            F.nvl(F.max("fetched_at"), F.lit(now)).alias("finalizado_em"),
        )
        .withColumns({"endpoint": F.lit(INSTALLMENT_FEED), "status": F.lit(SUCCESS)})
    )
    RunLog(warehouse, feeds).record(
        RUN_LOG.conform(feeds).withColumn("awaited", F.lit(False))
    )
    return children
