"""Replay recorded API traffic for test runs and debugging.

The recording has no tenant ids, so requests are joined to responses on token, path and query. The
join uses token digests, so plaintext tokens never reach a shuffle file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import (
    INSTALLMENT_FEED,
    INSTALLMENT_PATH,
    PAGE_NUMBER_PARAM,
    PAGE_SIZE_PARAM,
    SCANS,
    PaginationConfig,
)
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.operators.frames import lookup_join
from ledgerspark.operators.merge import latest_per_key
from ledgerspark.sources.service import (
    TokenProvider,
    land_attempts,
    parse_grants,
    redact_errors,
)
from ledgerspark.tables import API_PAGES, TENANT

# Path and query that identify token service requests in a recording.
TOKEN_PATH = "/oauth2/token"
TOKEN_QUERY = "grant_type=refresh_token"


@dataclass(frozen=True)
class RecordedService:
    """Replacement for ``live.Fetcher`` that replays ``exchanges`` in the ``API_EXCHANGES`` schema.

    If an attempt was recorded more than once, the latest is used. Unrecorded attempts are omitted.
    """

    exchanges: DataFrame
    key: MasterKey
    filters: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    rules: PaginationConfig = PaginationConfig()

    def grants(self, tenants: DataFrame) -> DataFrame:
        is_refresh = (F.col("path") == TOKEN_PATH) & (F.col("query") == TOKEN_QUERY)
        responses = self._traffic().where(is_refresh & (F.col("attempt") == 1))
        grants = parse_grants(responses, self.key, "token_digest", "exchange_id")
        latest_grants = latest_per_key(grants, ["token_digest"], ["exchange_id"])
        return lookup_join(
            self._digests(tenants, "refresh_token_enc"), latest_grants, ["token_digest"]
        )

    def land_feeds(
        self, runs: DataFrame, get_tokens: TokenProvider, as_of: date, folder: str
    ) -> DataFrame:
        page_no = F.regexp_extract(
            "query", f"(?:^|&){PAGE_NUMBER_PARAM}=([0-9]+)", 1
        ).try_cast("int")
        paged = self._traffic().withColumn("page_no", page_no)
        listings = paged.withColumn("scan", self._scan_asked_for(as_of)).where(
            "scan IS NOT NULL"
        )
        return self._land(runs, get_tokens, listings.select("*", "scan.*"), [], folder)

    def land_children(
        self, scans: DataFrame, get_tokens: TokenProvider, folder: str
    ) -> DataFrame:
        path = F.format_string(INSTALLMENT_PATH.format(evento_id="%s"), "evento_id")
        page_columns = {
            "endpoint": F.lit(INSTALLMENT_FEED),
            "page_no": F.lit(self.rules.first_page),
        }
        unpaged = self._traffic().where(F.col("query") == "").withColumns(page_columns)
        return self._land(
            scans.withColumn("path", path), get_tokens, unpaged, ["path"], folder
        )

    def _traffic(self) -> DataFrame:
        traffic = self.exchanges.withColumnRenamed("sent_token", "token")
        return traffic.withColumn("token_digest", F.sha2("token", 256))

    def _digests(self, tenants: DataFrame, token_column: str) -> DataFrame:
        return tenants.select(
            TENANT, self.key.fingerprint(token_column).alias("token_digest")
        )

    def _scan_asked_for(self, as_of: date) -> Column:
        """Return the endpoint and scan that exactly match the row's path and query, or null."""
        page_params = {
            PAGE_NUMBER_PARAM: F.col("page_no"),
            PAGE_SIZE_PARAM: self.rules.page_size,
        }
        cases = []
        for scan in SCANS:
            params = (
                scan.parameters(as_of, self.filters.get(scan.endpoint)) | page_params
            )
            pairs = (
                F.format_string("%s=%s", F.lit(name), F.lit(params[name]))
                for name in sorted(params)
            )
            matches = (F.col("path") == scan.path) & (
                F.col("query") == F.concat_ws("&", *pairs)
            )
            scan_id = F.expr(
                f"struct('{scan.endpoint}' AS endpoint, {scan.scan_no} AS scan_no)"
            )
            cases.append(F.when(matches, scan_id))
        return F.coalesce(*cases)

    def _land(
        self,
        work: DataFrame,
        get_tokens: TokenProvider,
        traffic: DataFrame,
        join_keys: list[str],
        folder: str,
    ) -> DataFrame:
        attempt_key = ["token_digest", "path", "query", "attempt"]
        responses = latest_per_key(
            redact_errors(traffic).drop("token"), attempt_key, ["exchange_id"]
        )
        with_digests = lookup_join(
            work, self._digests(get_tokens(work), "access_token_enc"), [TENANT], "inner"
        )
        attempts = lookup_join(
            with_digests, responses, ["token_digest", *join_keys], "inner"
        )
        return land_attempts(API_PAGES.conform(attempts), folder)
