"""Sync pipeline: load feeds into staging, refresh the mart, then update the last-sync timestamp.

Each step processes all the given tenants. Failures are represented as rows, so one tenant's failed
feed or malformed record never affects another. Staging is written before the run log, the mart
before its fingerprints, and the timestamp last. Every write is idempotent, so an interrupted sync
leaves its tenants due and the next run completes the remaining work.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import ERROR, SUCCESS, PaginationConfig
from ledgerspark.functions.documents import FLAT_ID_FIELDS, ID_FIELDS
from ledgerspark.operators.frames import lookup_join
from ledgerspark.operators.registry import ACCEPTED, evaluate_sync_requests, is_due
from ledgerspark.operators.tenancy import TenantSet, count_rows_per_tenant
from ledgerspark.plans.mart import (
    FLAT_REFRESH,
    FULL_REFRESH,
    INCREMENTAL_REFRESH,
    LoadSpec,
    MartOutcome,
    mart_summary,
    refresh_mart,
)
from ledgerspark.plans.staging import stage_children, stage_pages
from ledgerspark.plans.tenants import update_registry
from ledgerspark.sources.pages import PageSource
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import REGISTRY, STAGING, TENANT, Table

log = logging.getLogger(__name__)


class Step(StrEnum):
    """The steps of a sync, in execution order."""

    STAGING = "staging"
    MART = "mart"
    STAMPS = "stamps"


class SyncStopped(Exception):
    """The sync stopped early as configured by ``stop_after``. Its tenants are still due."""


class UnknownTenantError(LookupError):
    """The tenant to sync is not in the registry."""


@dataclass(frozen=True)
class SyncProfile:
    """Settings for an API version: mart loads, ID fields, child ingestion and pagination."""

    loads: Sequence[LoadSpec] = FULL_REFRESH
    id_members: Sequence[str] = ID_FIELDS
    with_children: bool = False
    rules: PaginationConfig = PaginationConfig()


STANDARD = SyncProfile()
INCREMENTAL = SyncProfile(INCREMENTAL_REFRESH)
FLAT = SyncProfile(FLAT_REFRESH, FLAT_ID_FIELDS, with_children=True)


def due_tenants(warehouse: Warehouse, now: datetime) -> TenantSet:
    """Return the scheduled tenants whose sync interval has elapsed."""
    return TenantSet(warehouse.read(REGISTRY).where(is_due(now)), "id")


@dataclass(frozen=True)
class SyncResult:
    """The result of a completed sync."""

    warehouse: Warehouse
    tenants: TenantSet
    token_failures: DataFrame
    feeds: DataFrame
    mart: MartOutcome
    now: datetime

    def summary(self) -> DataFrame:
        """Return one summary row per tenant.

        Includes feed outcomes, staged row count, mart totals, last-sync time and any token failure.
        """

        def read(table: Table) -> DataFrame:
            return self.warehouse.partitions(table, self.tenants).read()

        feed_counts = self.feeds.groupBy(TENANT).agg(
            F.count_if(F.col("status") == SUCCESS).alias("feeds_ok"),
            F.count_if(F.col("status") == ERROR).alias("feeds_failed"),
        )
        staged_rows = read(STAGING).where(
            (F.col("sincronizado_em") == self.now) & F.col("run_id").isNotNull()
        )
        sync_timestamps = read(REGISTRY).select(
            F.col("id").alias(TENANT), "ultimo_sync_em"
        )
        statuses = self.tenants.keys.join(self.mart.statuses(), TENANT, "left")
        return (
            self.tenants.keep(mart_summary(read, statuses))
            .join(feed_counts, TENANT, "left")
            .join(count_rows_per_tenant(staged_rows, "staged_written"), TENANT, "left")
            .join(sync_timestamps, TENANT, "left")
            .join(self.token_failures, TENANT, "left")
            .fillna(0, ["feeds_ok", "feeds_failed", "staged_written"])
        )


@dataclass(frozen=True)
class Sync:
    """Syncs tenant data from a page source into a warehouse.

    If ``stop_after`` is not the final step, ``SyncStopped`` is raised once that step completes.
    """

    warehouse: Warehouse
    source: PageSource
    profile: SyncProfile = STANDARD
    stop_after: Step = Step.STAMPS

    def due_tenants(self, now: datetime) -> SyncResult:
        """Run the scheduled sync for every tenant whose sync interval has elapsed."""
        return self.tenants(due_tenants(self.warehouse, now), now)

    def one_tenant(self, tenant: str, now: datetime) -> SyncResult:
        """Sync one registered tenant without filtering on active status, schedule or tokens."""
        tenants = TenantSet(self.warehouse.read(REGISTRY, tenant), "id")
        if tenant is None or not tenants:
            raise UnknownTenantError(f"tenant {tenant!r} is not registered")
        return self.tenants(tenants, now)

    def requested(self, requests: DataFrame, now: datetime) -> DataFrame:
        """Process a batch of manual sync requests, syncing each accepted tenant once.

        Returns each request with its outcome and, if it was accepted, its tenant's summary.
        """
        decisions = evaluate_sync_requests(requests, self.warehouse.read(REGISTRY))
        result = self.tenants(
            TenantSet(decisions.where(F.col("outcome") == ACCEPTED)), now
        )
        return lookup_join(decisions, result.summary(), [TENANT])

    def tenants(self, targets: TenantSet, now: datetime) -> SyncResult:
        """Sync the given tenants.

        A tenant remains due if its mart refresh fails or its token is rejected, but not if only
        feeds fail. Tenants with rejected tokens are skipped entirely.
        """
        token_failures = self.source.authorize(targets)
        authorized = (
            targets if token_failures.isEmpty() else targets.without(token_failures)
        )
        feeds = self._stage(self.source.tries(authorized), now)
        self._finished(Step.STAGING, authorized)
        mart = refresh_mart(self.warehouse, authorized, self.profile.loads)
        self._finished(Step.MART, mart.refreshed)
        update_registry(self.warehouse, mart.refreshed, now, ultimo_sync_em=now)
        self._finished(Step.STAMPS, mart.refreshed)
        if skipped_count := len(targets) - len(mart.refreshed):
            log.warning(
                "%d tenants were held back or have no valid token", skipped_count
            )
        return SyncResult(self.warehouse, targets, token_failures, feeds, mart, now)

    def _stage(self, attempts: DataFrame, now: datetime) -> DataFrame:
        pagination = self.profile.rules
        id_fields = self.profile.id_members
        feeds = stage_pages(self.warehouse, attempts, now, pagination, id_fields)
        if self.profile.with_children:
            stage_children(self.warehouse, attempts, self.source, now, pagination)
        return feeds

    def _finished(self, step: Step, tenants: TenantSet) -> None:
        log.info("wrote %s of %d tenants", step, len(tenants))
        if step == self.stop_after and step != Step.STAMPS:
            raise SyncStopped(f"stopped after {step}")
