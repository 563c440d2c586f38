"""The command line, for a scheduler to call.

Secrets come from the environment, so that they appear in no process list or job definition. A
master key there is a passphrase, or ``hex:`` and the 64 digits of the key itself.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import queries, tables
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.plans import credentials, mart, sync, tenants
from ledgerspark.plans.fetch import LiveSource, fetch_due_feeds
from ledgerspark.queries.context import open_tables
from ledgerspark.session import build_session, checkpoint
from ledgerspark.sinks import catalog, dashboard, extract
from ledgerspark.sources.api import ApiClient
from ledgerspark.sources.live import Fetcher
from ledgerspark.sources.pages import RecordedSource
from ledgerspark.sources.recording import RecordedService
from ledgerspark.sources.service import Service, encrypt_grants
from ledgerspark.sources.snapshot import SingleTenantSource, Snapshot
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.cash_flow import CashFlowStream
from ledgerspark.streaming.health import HealthStream
from ledgerspark.streaming.pages import PageStream
from ledgerspark.streaming.staging import MartStream, StagingStream

MASTER_KEY_ENV_VAR = "LEDGERSPARK_MASTER_KEY"
NEW_MASTER_KEY_ENV_VAR = "LEDGERSPARK_NEW_MASTER_KEY"
API_ENV_VARS = (
    "LEDGERSPARK_API_URL",
    "LEDGERSPARK_TOKEN_URL",
    "LEDGERSPARK_CLIENT_ID",
    "LEDGERSPARK_CLIENT_SECRET",
)

PROFILES = {
    "standard": sync.STANDARD,
    "incremental": sync.INCREMENTAL,
    "flat": sync.FLAT,
}
STREAMS = {
    "pages": PageStream,
    "staging": StagingStream,
    "mart": MartStream,
    "cash-flow": CashFlowStream,
    "health": HealthStream,
}
REGISTRY_JOBS = {
    "create": tenants.create_tenants,
    "update": tenants.update_tenants,
    "deactivate": tenants.deactivate_tenants,
    "purge": tenants.purge_tenants,
}

# The columns of a result by whose values its rows are counted.
OUTCOME_COLUMNS = ("outcome", "mart", "status", "feeds_failed")
MAX_DISPLAY_ROWS = 20

log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """The job did not do all that it was asked to."""


def _setting(name: str) -> str:
    if not os.environ.get(name):
        raise JobFailed(f"the environment variable {name} is not set")
    return os.environ[name]


def _get_secret(name: str) -> str | bytes:
    value = _setting(name)
    return (
        bytes.fromhex(value.removeprefix("hex:")) if value.startswith("hex:") else value
    )


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


class Commands:
    """One method per command. A DataFrame that it returns is shown, or written to ``--output``."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.now = self._clock()
        self.warehouse = Warehouse(spark, options.folder)

    def load(self) -> None:
        """Start a warehouse from an export."""
        if self.warehouse.has(tables.REGISTRY):
            raise JobFailed(f"{self.warehouse.root} is a warehouse already")
        export = Snapshot(self.spark, self.options.export)
        seeded = Warehouse(
            self.spark, self.warehouse.root, export, self.options.buckets
        )
        seeded.rewrite(
            *tables.TENANT_TABLES, *filter(export.has, [tables.TENANT_TOKENS])
        )
        seeded.rewrite(tables.REGISTRY)

    def rebucket(self) -> None:
        """Lay out all tables anew, in a number of buckets that suits their present size."""
        buckets = self.options.buckets or Warehouse.buckets_for(self.warehouse)
        resized = Warehouse(self.spark, self.warehouse.root, buckets=buckets)
        resized.rewrite(*filter(resized.has, tables.WAREHOUSE_TABLES))

    def sync(self) -> DataFrame:
        """Sync the due tenants, one tenant, or those of manual requests."""
        options = self.options
        recorded = options.pages and RecordedSource(
            self._input(options.pages, tables.API_PAGES)
        )
        job = sync.Sync(
            self.warehouse, recorded or self._live(), PROFILES[options.profile]
        )
        if options.tenant is not None:
            return job.one_tenant(options.tenant, self.now).summary()
        if options.requests:
            requests = self._input(options.requests, tables.TENANT_REQUESTS)
            return job.requested(requests, self.now)
        return job.due_tenants(self.now).summary()

    def fetch(self) -> DataFrame:
        """Land the due tenants' feeds without loading them."""
        return fetch_due_feeds(self._live())

    def renew_tokens(self) -> DataFrame:
        """Renew the due tenants' expiring access tokens."""
        due = sync.due_tenants(self.warehouse, self.now)
        return self._vault().renew(due, self._service(), self.now)

    def refresh_mart(self) -> DataFrame:
        """Rebuild the mart from staging alone."""
        outcome = mart.refresh_mart(
            self.warehouse, loads=PROFILES[self.options.profile].loads
        )
        return mart.mart_summary(self.warehouse.read, outcome.statuses())

    def registry(self) -> DataFrame:
        """Apply the requests for one action to the tenant registry."""
        requests = self._input(self.options.requests, tables.TENANT_REQUESTS)
        decided = REGISTRY_JOBS[self.options.action](self.warehouse, requests, self.now)
        return decided.select("request_id", tables.TENANT, "outcome")

    def store_tokens(self) -> DataFrame:
        """Store granted tokens, encrypted."""
        grants = self._input(self.options.grants, tables.TOKEN_GRANTS)
        return self._vault().store(
            encrypt_grants(grants, self._key(MASTER_KEY_ENV_VAR)), self.now
        )

    def rotate_key(self) -> None:
        """Encrypt all stored secrets under a new master key."""
        old_key = self._key(MASTER_KEY_ENV_VAR)
        new_key = self._key(NEW_MASTER_KEY_ENV_VAR)
        vault = self._vault()
        vault.store_pending(self.now)
        credentials.rotate_master_key(self.warehouse, old_key, new_key, vault.table)

    def stream(self) -> None:
        """Keep tables current from a landing folder."""
        options = self.options
        job = STREAMS[options.job](self.warehouse, self._clock)
        job.start(options.landing, options.progress, options.every).awaitTermination()

    def publish(self) -> None:
        """Publish the mart and its views to the catalog."""
        current = {table: self.warehouse.read(table) for table in tables.MART_TABLES}
        options = self.options
        buckets = self.warehouse.bucket_count(tables.INSTALLMENTS)
        catalog.publish_mart(
            self.spark, current, options.to, options.database, buckets=buckets
        )

    def export_ledger(self) -> None:
        """Write the whole ledger as CSV."""
        dimensions = (
            tables.REGISTRY,
            tables.CATEGORIES,
            tables.COST_CENTERS,
            tables.ACCOUNTS,
        )
        rows = extract.ledger_extract(
            *map(self.warehouse.read, (tables.INSTALLMENTS, *dimensions))
        )
        extract.write_extract(rows, self.options.to)

    def export_dashboards(self) -> None:
        """Write each active tenant's dashboard as JSON."""
        inputs = map(
            self.warehouse.read,
            (tables.REGISTRY, tables.INSTALLMENTS, tables.CATEGORIES),
        )
        documents = dashboard.dashboard_documents(*inputs, self.now.date())
        dashboard.write_documents(documents, self.options.to)

    def unused_folders(self) -> None:
        """List the superseded folders that a retention job may remove."""
        for folder in self.warehouse.unused_folders():
            print(folder)

    def query(self) -> DataFrame:
        """Run a named query on a warehouse or an export, without changing it."""
        query = queries.get_queries_by_name()[self.options.name]
        data = open_tables(self.spark, self.options.folder)
        if self.options.tenant is not None:
            data = SingleTenantSource(data, self.options.tenant)
        wanted = inspect.signature(query).parameters
        given = {
            n: v
            for n in ("limit", "top", "kinds")
            if (v := vars(self.options)[n]) is not None
        }
        if unknown := given.keys() - wanted.keys():
            raise JobFailed(
                f"{self.options.name} takes no {' or '.join(sorted(unknown))}"
            )
        if "master_key" in wanted and os.environ.get(MASTER_KEY_ENV_VAR):
            given["master_key"] = _get_secret(MASTER_KEY_ENV_VAR)
        clock = {"now": self.now, "as_of": self.now.date()}
        return query(
            self.spark, data, **given, **{n: v for n, v in clock.items() if n in wanted}
        )

    def _clock(self) -> datetime:
        return self.options.now or datetime.now(UTC)

    def _input(self, path: str, table: tables.Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(path, recursiveFileLookup=True)

    def _key(self, variable: str) -> MasterKey:
        return MasterKey(self.spark, _get_secret(variable))

    def _vault(self) -> credentials.Vault:
        separate = self.warehouse.has(tables.TENANT_TOKENS)
        return credentials.Vault(
            self.warehouse, tables.TENANT_TOKENS if separate else tables.REGISTRY
        )

    def _service(self) -> Service:
        key = self._key(MASTER_KEY_ENV_VAR)
        if self.options.exchanges:
            return RecordedService(
                self._input(self.options.exchanges, tables.API_EXCHANGES), key
            )
        return Fetcher(ApiClient(*map(_setting, API_ENV_VARS)), key)

    def _live(self) -> LiveSource:
        return LiveSource(
            self._vault(), self._service(), self.options.landing, self._clock
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, *required_paths: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        sub.set_defaults(method=method)
        _add_common_options(sub)
        for option in required_paths:
            sub.add_argument(option, required=True, metavar="PATH")
        return sub

    command(Commands.load, "--export").add_argument("--buckets", type=int)
    command(Commands.rebucket).add_argument("--buckets", type=int)
    syncing = command(Commands.sync)
    _add_sync_options(syncing)
    for calling in (
        syncing,
        command(Commands.fetch, "--landing"),
        command(Commands.renew_tokens),
    ):
        calling.add_argument(
            "--exchanges", help="answer requests from this recording of the API"
        )
    command(Commands.refresh_mart).add_argument(
        "--profile", choices=PROFILES, default="standard"
    )
    command(Commands.registry, "--requests").add_argument(
        "action", choices=REGISTRY_JOBS
    )
    command(Commands.store_tokens, "--grants")
    command(Commands.rotate_key)
    command(Commands.publish, "--to").add_argument("--database", default="mart")
    command(Commands.export_ledger, "--to")
    command(Commands.export_dashboards, "--to")
    command(Commands.unused_folders)

    stream = command(Commands.stream, "--landing", "--progress")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    query = command(Commands.query)
    names = sorted(queries.get_queries_by_name())
    query.add_argument("name", choices=names, metavar="name", help="%(choices)s")
    query.add_argument("--tenant", help="read only this tenant's rows")
    query.add_argument("--limit", type=int, help="the length of each tenant's listing")
    query.add_argument("--top", type=int, help="the length of each ranking")
    query.add_argument(
        "--type", dest="kinds", action="append", help="a category type to rank"
    )
    return parser


def _add_common_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("folder", help="the warehouse")
    command.add_argument("--now", type=_moment, help="an ISO time to use as the clock")
    command.add_argument("--output", help="a new folder for all rows of the result")
    command.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )


def _add_sync_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="call the API and keep its answers here")
    source.add_argument("--pages", help="replay recorded answers instead")
    chosen = command.add_mutually_exclusive_group()
    chosen.add_argument("--tenant", help="sync this tenant instead of the due ones")
    chosen.add_argument("--requests", help="sync the tenants of these manual requests")
    command.add_argument("--profile", choices=PROFILES, default="standard")


def _report_result(result: DataFrame, options: argparse.Namespace) -> None:
    """Write all rows or show the first, and then count all rows of a job by their outcomes."""
    is_job = options.method is not Commands.query
    outcomes = [name for name in OUTCOME_COLUMNS if is_job and name in result.columns]
    if outcomes or not options.output:
        result = checkpoint(result)
    if options.output:
        result.write.save(options.output, options.format, header=True, escape='"')
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
        print(f"{result.count()} rows in all; --output writes every one")
    if outcomes:
        for *values, count in (
            result.groupBy(outcomes).count().orderBy(outcomes).toLocalIterator()
        ):
            print(
                f"{count} with", ", ".join(f"{n}={v}" for n, v in zip(outcomes, values))
            )
    if "token_failure" in result.columns:
        _raise_on_token_failures(result)


def _raise_on_token_failures(result: DataFrame) -> None:
    failures = result.select(tables.TENANT, "token_failure").dropna().distinct()
    count = 0
    for count, (tenant, reason) in enumerate(failures.toLocalIterator(), 1):
        log.error("tenant %s has no access token: %s", tenant, reason)
    if count:
        raise JobFailed(f"{count} tenants are left without an access token")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Exits with 1 if the job failed, or ended with a tenant that has no token."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if (result := options.method(Commands(spark, options))) is not None:
            _report_result(result, options)
    except (
        JobFailed,
        credentials.KeyRotationError,
        sync.UnknownTenantError,
    ) as failure:
        log.error("%s", failure)
        return 1
    return 0
