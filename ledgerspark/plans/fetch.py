"""Fetch sync data from the live API."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import ERROR, FEEDS
from ledgerspark.operators.ordering import number_rows
from ledgerspark.operators.registry import UNAUTHORIZED
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.plans.credentials import Vault
from ledgerspark.plans.sync import due_tenants
from ledgerspark.sources.pages import NO_PAGES_ERROR, PagedReader
from ledgerspark.sources.service import Service
from ledgerspark.tables import TENANT


class LiveSource:
    """A single run against the API, with its responses stored under ``landing``.

    The run starts when the source is created. ``clock`` is read again whenever tokens are needed,
    so those that expire during a long run are refreshed.
    """

    def __init__(
        self,
        token_store: Vault,
        service: Service,
        landing: str,
        clock: Callable[[], datetime],
    ) -> None:
        self.vault = token_store
        self.service = service
        self.landing = landing
        self._clock = clock
        self.started = clock()
        # Microseconds since the epoch, so that a later run has a larger id.
        self.run_id = round(self.started.timestamp() * 1_000_000)

    def authorize(self, tenants: TenantSet) -> DataFrame:
        return (
            self.vault.renew(tenants, self.service, self.started)
            .drop("outcome")
            .dropna()
        )

    def tries(self, tenants: TenantSet) -> DataFrame:
        runs = self._in_this_run(tenants.keys)
        as_of = self.started.date()
        return self.service.land_feeds(
            runs, self._fresh_tokens, as_of, self._new_folder()
        )

    def child_tries(self, tenants: TenantSet, parents: DataFrame) -> DataFrame:
        scans = number_rows(parents, [TENANT], ["evento_id"]).withColumnRenamed(
            "row_no", "scan_no"
        )
        folder = self._new_folder()
        return self.service.land_children(
            self._in_this_run(scans), self._fresh_tokens, folder
        )

    def _fresh_tokens(self, requests: DataFrame) -> DataFrame:
        tenants, now = TenantSet(requests), self._clock()
        if now > self.started:
            self.vault.renew(tenants, self.service, now)
        return self.vault.tokens(tenants).select(TENANT, "access_token_enc")

    def _in_this_run(self, df: DataFrame) -> DataFrame:
        return df.withColumn("run_id", F.lit(self.run_id).cast("bigint"))

    def _new_folder(self) -> str:
        return f"{self.landing}/run-{self.run_id}-{uuid.uuid4().hex[:12]}"


def fetch_due_feeds(source: LiveSource) -> DataFrame:
    """Fetch due tenants' feeds to the landing zone without loading them, e.g. for a ``PageStream``.

    Returns one row per due tenant and feed with its page and record counts. A tenant without a
    usable access token has the status ``unauthorized``, with the reason in ``token_failure``.
    """
    due = due_tenants(source.vault.warehouse, source.started)
    auth_failures = source.authorize(due)
    fetched = PagedReader(
        source.tries(due.without(auth_failures)), source.service.rules
    ).feeds
    expected = due.keys.withColumn("endpoint", F.explode(F.lit(list(FEEDS))))
    no_pages = F.col("status").isNull() & F.col("token_failure").isNull()
    return (
        expected.join(fetched, [TENANT, "endpoint"], "left")
        .join(auth_failures, TENANT, "left")
        .select(
            TENANT,
            "endpoint",
            F.when(no_pages, ERROR).otherwise(F.col("status")).alias("status"),
            "pages_read",
            "registros",
            F.when(no_pages, NO_PAGES_ERROR)
            .otherwise(F.col("mensagem_erro"))
            .alias("mensagem_erro"),
            "token_failure",
        )
        .fillna({"status": UNAUTHORIZED, "pages_read": 0, "registros": 0})
    )
