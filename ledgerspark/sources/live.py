"""Fetch data from the live API on the executors.

Requests are DataFrame rows, so their number is not limited by what one process can enumerate. Every
response is landed before it is read, so downstream jobs and their task retries never call the API
again. Tokens are decrypted after the last shuffle, so they are never written in plaintext.
"""

from __future__ import annotations

import itertools
import urllib.parse
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.feeds import (
    INSTALLMENT_FEED,
    INSTALLMENT_PATH,
    SCANS,
    PaginationConfig,
)
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.operators.frames import lookup_join, union_all
from ledgerspark.sources.api import ApiClient, Request
from ledgerspark.sources.pages import planned_scans
from ledgerspark.sources.service import (
    TokenProvider,
    land_attempts,
    parse_grants,
    redact_errors,
)
from ledgerspark.tables import API_PAGES, PAGE_KEY, SCAN_KEY, TENANT

_ROWS_PER_BATCH = 32
_TASKS_PER_CORE = 2
_RESPONSE_SCHEMA = "token string, http_status int, body string, erro string"
_ATTEMPT_SCHEMA = (
    f"{API_PAGES.ddl}, token string, full boolean, last_page int, refused_attempt int"
)

RequestBuilder = Callable[[dict, int], Request]


@dataclass(frozen=True)
class Fetcher:
    """Fetches feeds, child installments and tokens for tenant rows; see ``service.Service``.

    A scan's page count is unknown in advance and may be very large for a single tenant, so pages
    are fetched in waves. The first wave fetches ``pages_per_task`` pages of each scan. Each later
    wave doubles the number of parallel page ranges per unfinished scan, up to
    ``max_parallel_ranges``. A range that starts past the last page costs one request, and readers
    ignore its response.

    Every wave starts with fresh tokens. If a token expires mid-range, the range is resumed once.
    ``filters`` maps an endpoint to request filters that override the defaults.
    """

    client: ApiClient
    key: MasterKey
    filters: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    pages_per_task: int = 50
    max_parallel_ranges: int = 8

    @property
    def rules(self) -> PaginationConfig:
        return self.client.rules

    def grants(self, tenants: DataFrame) -> DataFrame:
        refresh = partial(_refresh_access_token, self.client)
        responses = self._fetch(
            tenants,
            "refresh_token_enc",
            refresh,
            f"{TENANT} string, {_RESPONSE_SCHEMA}",
        )
        return parse_grants(responses, self.key, TENANT)

    def land_feeds(
        self, runs: DataFrame, get_tokens: TokenProvider, as_of: date, folder: str
    ) -> DataFrame:
        listings = {
            (s.endpoint, s.scan_no): (
                s.path,
                s.parameters(as_of, self.filters.get(s.endpoint)),
            )
            for s in SCANS
        }
        request_of = partial(_build_page_request, self.client, listings)
        pending_scans = planned_scans(runs)
        first_page = self.rules.first_page
        num_ranges = 1
        waves = []
        while not waves or not pending_scans.isEmpty():
            num_pages = num_ranges * self.pages_per_task
            start_pages = F.lit(
                list(range(first_page, first_page + num_pages, self.pages_per_task))
            )
            page_ranges = pending_scans.withColumn("page_no", F.explode(start_pages))
            page_ranges = page_ranges.withColumn(
                "last_page", F.col("page_no") + self.pages_per_task - 1
            )
            waves.append(
                self._land_wave(
                    page_ranges, request_of, get_tokens, f"{folder}/from-{first_page}"
                )
            )
            full_page_counts = (
                waves[-1].groupBy(*SCAN_KEY).agg(F.count_if("full").alias("full"))
            )
            pending_scans = full_page_counts.where(F.col("full") == num_pages).select(
                *SCAN_KEY
            )
            first_page = first_page + num_pages
            num_ranges = min(2 * num_ranges, self.max_parallel_ranges)
        return API_PAGES.conform(union_all(waves))

    def land_children(
        self, scans: DataFrame, get_tokens: TokenProvider, folder: str
    ) -> DataFrame:
        page_no = F.lit(self.rules.first_page)
        page_columns = {
            "endpoint": F.lit(INSTALLMENT_FEED),
            "page_no": page_no,
            "last_page": page_no,
        }
        request_of = partial(_build_children_request, self.client)
        return API_PAGES.conform(
            self._land_wave(
                scans.withColumns(page_columns), request_of, get_tokens, folder
            )
        )

    def _land_wave(
        self,
        page_ranges: DataFrame,
        request_of: RequestBuilder,
        get_tokens: TokenProvider,
        folder: str,
    ) -> DataFrame:
        def fetch_and_land(
            work: DataFrame, subfolder: str, may_resume: bool
        ) -> DataFrame:
            fetch_range = partial(
                _fetch_page_range, self.client, request_of, may_resume
            )
            with_tokens = lookup_join(work, get_tokens(work), [TENANT], "inner")
            attempts = self._fetch(
                with_tokens, "access_token_enc", fetch_range, _ATTEMPT_SCHEMA
            )
            return land_attempts(
                redact_errors(attempts).drop("token"), f"{folder}/{subfolder}"
            )

        attempts = fetch_and_land(
            page_ranges.withColumn("attempt", F.lit(1)), "first", may_resume=True
        )
        unauthorized = attempts.where(F.col("refused_attempt").isNotNull()).selectExpr(
            *PAGE_KEY, "evento_id", "last_page", "refused_attempt AS attempt"
        )
        return (
            attempts
            if unauthorized.isEmpty()
            else attempts.union(fetch_and_land(unauthorized, "resumed", False))
        )

    def _fetch(
        self,
        work: DataFrame,
        token_column: str,
        fetch_fn: Callable[[dict], Iterable[dict]],
        ddl: str,
    ) -> DataFrame:
        """Repartition ``work``, decrypt ``token_column`` and flat-map ``fetch_fn`` over the rows."""
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            results = itertools.chain.from_iterable(map(fetch_fn, rows))
            while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

        num_partitions = (
            _TASKS_PER_CORE * work.sparkSession.sparkContext.defaultParallelism
        )
        repartitioned = work.repartition(
            num_partitions, *work.drop(token_column).columns
        )
        return repartitioned.withColumn(
            "token", self.key.decrypt(token_column)
        ).mapInArrow(fetch_partition, ddl)


def _fetch_page_range(
    client: ApiClient, request_of: RequestBuilder, may_resume: bool, work: dict
) -> Iterator[dict]:
    """Yield every attempt for a page range, stopping after the first page that is not full.

    If ``may_resume`` is set, an attempt rejected with HTTP 401 is numbered 0 so that readers ignore
    it, and its original number is stored in ``refused_attempt``.
    """
    for page_no in range(work["page_no"], work["last_page"] + 1):
        first_attempt = work["attempt"] if page_no == work["page_no"] else 1
        for attempt, response in client.tries(request_of(work, page_no), first_attempt):
            is_full = response.record_count() >= client.rules.page_size
            metadata = {
                "page_no": page_no,
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
            }
            if may_resume and response.http_status == HTTPStatus.UNAUTHORIZED:
                metadata |= {"attempt": 0, "refused_attempt": attempt}
            yield work | asdict(response) | metadata | {"full": is_full}
        if not is_full:
            return


def _build_page_request(
    client: ApiClient, listings: Mapping, scan: dict, page_no: int
) -> Request:
    return client.page(
        scan["token"], *listings[scan["endpoint"], scan["scan_no"]], page_no
    )


def _build_children_request(client: ApiClient, scan: dict, page_no: int) -> Request:
    path = INSTALLMENT_PATH.format(
        evento_id=urllib.parse.quote(scan["evento_id"], safe="")
    )
    return client.get(scan["token"], path)


def _refresh_access_token(client: ApiClient, tenant: dict) -> Iterator[dict]:
    yield tenant | asdict(client.refresh(tenant["token"]))
