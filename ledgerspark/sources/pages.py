"""Read landed API responses, applying the pagination, retry and failure rules.

The input has one row per page attempt in the ``API_PAGES`` schema, whether freshly fetched or
previously recorded. The rules describe a client that paginates sequentially, but are implemented
with aggregations and joins, so even a million-page scan is distributed across the cluster. Page
bodies are reduced to counts before the first shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.feeds import INSTALLMENT_FEED, ERROR, SCANS, SUCCESS, PaginationConfig
from ledgerspark.functions.documents import (
    ID_FIELDS,
    allow_duplicate_json_keys,
    extract_page_records,
    parse_whole,
    plain_numbers,
)
from ledgerspark.functions.money import or_zero
from ledgerspark.operators.frames import compute_once
from ledgerspark.operators.tenancy import TenantSet
from ledgerspark.session import checkpoint
from ledgerspark.tables import API_PAGES, FEED_KEY, PAGE_KEY, SCAN_KEY, TENANT

NO_PAGES_ERROR = "nothing has landed"

_PAGES_PER_PART = 256
_MAX_ERROR_DETAIL_CHARS = 500


class PageSource(Protocol):
    """Source of API responses for a sync: ``RecordedSource`` or ``plans.fetch.LiveSource``."""

    def authorize(self, tenants: TenantSet) -> DataFrame:
        """Authorize the tenants and return those that failed, each with its ``token_failure``."""

    def tries(self, tenants: TenantSet) -> DataFrame:
        """Return all page attempts for these tenants' feeds, in the ``API_PAGES`` schema."""

    def child_tries(self, tenants: TenantSet, parents: DataFrame) -> DataFrame:
        """Return child installment attempts for ``parents`` (rows of tenant and ``evento_id``)."""


@dataclass(frozen=True)
class RecordedSource:
    """Replays previously landed responses, with no tokens or delays."""

    pages: DataFrame

    def authorize(self, tenants: TenantSet) -> DataFrame:
        return tenants.keys.withColumn("token_failure", F.lit("")).limit(0)

    def tries(self, tenants: TenantSet) -> DataFrame:
        return tenants.keep(self.pages)

    def child_tries(self, tenants: TenantSet, parents: DataFrame) -> DataFrame:
        return tenants.keep(self.pages.where(F.col("endpoint") == INSTALLMENT_FEED))


def planned_scans(runs: DataFrame) -> DataFrame:
    """Expand each run to one row per planned scan, adding ``endpoint`` and ``scan_no``."""
    scans = (
        F.expr(f"struct('{s.endpoint}' AS endpoint, {s.scan_no} AS scan_no)")
        for s in SCANS
    )
    return runs.select("*", F.inline(F.array(*scans)))


def reply(detail: Column) -> Column:
    """Format an attempt's outcome as its HTTP status and ``detail``, falling back to its error."""
    status = F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))
    excerpt = F.nullif(F.left(detail, F.lit(_MAX_ERROR_DETAIL_CHARS)), F.lit(""))
    return F.coalesce(
        F.concat(status, F.lit(": "), excerpt), status, "erro", F.lit("none")
    )


def explode_page_records(responses: DataFrame, known_whole: bool = False) -> DataFrame:
    """Explode each body into one row per record, with a 1-based ``pos`` and parsed ``document``.

    ``known_whole`` skips the check for trailing content after the JSON, for validated bodies.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    text = plain_numbers("body")
    parse = F.try_parse_json if known_whole else parse_whole
    parsed = responses.withColumn("_body", parse(text))
    records = F.posexplode(extract_page_records(F.col("_body"), text)).alias(
        "pos", "document"
    )
    return (
        parsed.select("*", records)
        .withColumn("pos", F.col("pos") + 1)
        .drop("body", "_body")
    )


def count_records(
    attempts: DataFrame, id_fields: Sequence[str] = ID_FIELDS
) -> DataFrame:
    """Add per-attempt counts of all records (``records``) and those with an id (``identified``).

    Both are null unless the attempt returned a successful JSON response.
    """
    allow_duplicate_json_keys(attempts.sparkSession)
    body = F.when(F.col("http_status") < 400, F.col("body"))
    id_schema = f"struct<{', '.join(f'{field}: string' for field in id_fields)}>"
    parsed = attempts.withColumn("_body", parse_whole(body)).withColumn(
        "_ids", extract_page_records(F.col("_body"), body, id_schema)
    )
    with_id = F.filter(
        "_ids", lambda ids: F.coalesce(*map(ids.getField, id_fields)).isNotNull()
    )
    counts = {"records": F.array_size("_ids"), "identified": F.array_size(with_id)}
    return compute_once(parsed, **counts).drop("_body", "_ids")


class PagedReader:
    """Derives pages, scans, feeds and their records from request attempts.

    ``attempts`` may contain duplicates and rows that a sequential client would never have reached.
    If it already has the ``count_records`` columns, the bodies are not reparsed to compute them.
    """

    def __init__(
        self,
        attempts: DataFrame,
        rules: PaginationConfig = PaginationConfig(),
        id_fields: Sequence[str] = ID_FIELDS,
    ) -> None:
        self._tries = attempts
        self._counted = (
            attempts
            if "records" in attempts.columns
            else count_records(attempts, id_fields)
        )
        self._rules = rules

    @cached_property
    def pages(self) -> DataFrame:
        """One row per page that was attempted or that a scan would request next.

        ``attempt`` is the successful attempt's number, and ``failure`` is the reason none succeeded.
        ``awaited`` is true if the page failed only because a required attempt has not landed.
        """
        rules = self._rules
        status = F.col("http_status")
        attempt = F.col("attempt")
        in_range = attempt.between(1, rules.max_attempts)
        is_transient = status.isNull() | (status == 429) | (status >= 500)
        message = reply(F.when(status >= 400, F.col("body"))).alias("reply")
        outcome = F.struct(
            attempt, status, "records", "identified", message, "fetched_at"
        )
        is_attempted = F.col("wanted") == F.col("page_no")
        # Also emit the first and next page numbers for each attempt, so missing pages get a row.
        expected_pages = F.array(
            "page_no", F.try_add("page_no", F.lit(1)), F.lit(rules.first_page)
        )
        grouped = (
            self._counted.withColumn(
                "wanted", F.explode(F.array_distinct(expected_pages))
            )
            .where(F.col("wanted") >= rules.first_page)
            .groupBy(*SCAN_KEY, F.col("wanted").alias("page_no"))
            .agg(
                F.collect_set(
                    F.when(is_attempted & in_range & is_transient, outcome)
                ).alias("retried"),
                F.min(F.when(is_attempted & in_range & ~is_transient, outcome)).alias(
                    "final"
                ),
                F.min("fetched_at").alias("first_seen"),
            )
        )
        return checkpoint(self._decide(grouped))

    def _decide(self, grouped: DataFrame) -> DataFrame:
        """Resolve each page's outcome from its first attempt that is not a transient failure."""
        max_attempts = self._rules.max_attempts
        attempt_numbers = F.sequence(F.lit(1), F.lit(max_attempts + 1))
        required_attempt = F.col("needed")
        is_resolved = F.col("final.attempt").eqNullSafe(required_attempt)
        is_successful = is_resolved & F.col("final.records").isNotNull()
        retries_exhausted = required_attempt > max_attempts
        last_error = F.array_max("retried")["reply"]
        failure = (
            F.when(is_successful, None)
            .when(
                is_resolved & (F.col("final.http_status") >= 400), F.col("final.reply")
            )
            .when(is_resolved, "the body is not JSON")
            .when(
                retries_exhausted,
                F.format_string(
                    f"no answer in {max_attempts} tries, last: %s", last_error
                ),
            )
            .otherwise(F.format_string("try %d is missing", required_attempt))
        )
        used_attempts = F.filter(
            F.array_append("retried", F.col("final")),
            lambda x: x["attempt"] <= required_attempt,
        )
        return grouped.withColumn(
            "needed", F.array_min(F.array_except(attempt_numbers, "retried.attempt"))
        ).select(
            *PAGE_KEY,
            "first_seen",
            (required_attempt - 1 + is_resolved.cast("int")).alias("requests"),
            F.when(is_successful, required_attempt).alias("attempt"),
            F.when(is_successful, F.col("final.records")).alias("records"),
            F.when(is_successful, F.col("final.identified")).alias("identified"),
            failure.alias("failure"),
            (~is_resolved & ~retries_exhausted).alias("awaited"),
            F.array_min(used_attempts["fetched_at"]).alias("iniciado_em"),
            F.array_max(used_attempts["fetched_at"]).alias("finalizado_em"),
        )

    def scans(self) -> DataFrame:
        """Return one row per attempted scan, with its status and counts up to its last page."""
        is_full = or_zero("records") >= self._rules.page_size
        scan_ends = (
            self.pages.where(~is_full)
            .groupBy(*SCAN_KEY)
            .agg(F.min("page_no").alias("last_page"))
        )
        return (
            self._pages_up_to(scan_ends)
            .groupBy(*SCAN_KEY, "last_page")
            .agg(
                F.sum("requests").alias("requests"),
                F.count("attempt").alias("pages_read"),
                or_zero(F.sum("records")).alias("records_read"),
                or_zero(F.sum("identified")).alias("identified"),
                F.max("failure").alias("failure"),
                F.bool_or("awaited").alias("awaited"),
                *_time_span_aggregates(),
            )
            .withColumn("status", _status(F.col("failure")))
        )

    @cached_property
    def feeds(self) -> DataFrame:
        """One row for each of a run's six feeds, including feeds with no attempts.

        A feed stops at its first failed scan. ``registros`` counts the records with an id read up
        to that point, and ``last_pages`` maps each scan read to its last page. A feed's timestamps
        span its first to last attempt, defaulting to the run's start time if it has none.
        """
        runs = self.pages.groupBy(TENANT, "run_id").agg(
            F.min("first_seen").alias("run_start")
        )
        scans = (
            planned_scans(runs)
            .join(self.scans(), list(SCAN_KEY), "left")
            .withColumn(
                "failure", F.nvl2("status", "failure", F.lit("nothing has landed"))
            )
            .fillna({"awaited": True, "last_page": self._rules.first_page})
        )
        has_failed = F.col("failure").isNotNull()
        feed_window = Window.partitionBy(*FEED_KEY).orderBy("scan_no")
        failures_before = F.count("failure").over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        message = F.format_string(
            "%s, scan %d, page %d: %s",
            _endpoint_path(),
            "scan_no",
            "last_page",
            "failure",
        )
        last_pages = F.map_from_entries(
            F.collect_list(F.struct("scan_no", "last_page"))
        )
        return checkpoint(
            scans.withColumn("failures_before", failures_before)
            .where(F.col("failures_before") == 0)
            .groupBy(*FEED_KEY, "run_start")
            .agg(
                or_zero(F.sum("pages_read")).alias("pages_read"),
                or_zero(F.sum("identified")).alias("registros"),
                F.max(F.when(has_failed, message)).alias("mensagem_erro"),
                F.bool_or("awaited").alias("awaited"),
                *_time_span_aggregates(),
                last_pages.alias("last_pages"),
            )
            .withColumn("status", _status(F.col("mensagem_erro")))
            .withColumns(
                {
                    name: F.nvl(name, "run_start")
                    for name in ("iniciado_em", "finalizado_em")
                }
            )
            .drop("run_start")
        )

    def feed_records(self) -> DataFrame:
        """Return the records of successful feeds. Even valid pages of a failed feed are excluded."""
        successful_feeds = self.feeds.where(F.col("status") == SUCCESS)
        scan_ends = successful_feeds.select(
            *FEED_KEY, F.explode("last_pages").alias("scan_no", "last_page")
        )
        return self.records_of(self._pages_up_to(scan_ends))

    def _pages_up_to(self, scan_ends: DataFrame) -> DataFrame:
        """Return each given scan's pages up to ``last_page``, joining in chunks to avoid skew."""

        def chunk_index(column: str) -> Column:
            return F.floor((F.col(column) - self._rules.first_page) / _PAGES_PER_PART)

        chunks = scan_ends.withColumn(
            "part", F.explode(F.sequence(F.lit(0), chunk_index("last_page")))
        )
        pages = self.pages.withColumn("part", chunk_index("page_no")).join(
            chunks, [*SCAN_KEY, "part"]
        )
        return pages.where(F.col("page_no") <= F.col("last_page"))

    def records_of(self, pages: DataFrame) -> DataFrame:
        """Return the records of the given pages. Duplicate attempts produce duplicate records."""
        response_keys = pages.where(F.col("records") > 0).select(*API_PAGES.key)
        # Use a shuffle join: there is one key per page, and the shuffle also balances the parsing.
        responses = self._tries.join(
            response_keys.hint("shuffle_hash"), list(API_PAGES.key), "left_semi"
        )
        return explode_page_records(responses, known_whole=True)


def _time_span_aggregates() -> list[Column]:
    return [
        F.min("iniciado_em").alias("iniciado_em"),
        F.max("finalizado_em").alias("finalizado_em"),
    ]


def _endpoint_path() -> Column:
    return F.coalesce(
        *(F.when(F.col("endpoint") == scan.endpoint, scan.path) for scan in SCANS)
    )


def _status(failure: Column) -> Column:
    return F.when(failure.isNull(), SUCCESS).otherwise(ERROR)
