"""Compare join-based token renewal and fetching with a sequential reference client.

All tokens and keys in these tests are fake.
"""

from __future__ import annotations

import hashlib
import urllib.parse
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerspark import cli
from ledgerspark.feeds import FEEDS, SCANS
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.queries import live
from ledgerspark.queries.context import NOW, TODAY, read
from ledgerspark.queries.registry import tenants_due
from ledgerspark.session import new_scratch_path
from ledgerspark.sources.api import Response, ApiClient, Request
from ledgerspark.sources.recording import RecordedService
from ledgerspark.tables import API_EXCHANGES, API_PAGES, TENANT_TOKENS
from tests import brute_force as brute
from tests.helpers import assert_same_rows, make_dataframe, rows, values


class SerialClient:
    """Renews tokens and reads feeds for tenants due for a sync, using recorded responses."""

    def __init__(self, spark, folder: str) -> None:
        exchanges = sorted(
            brute.load(folder, "api_exchanges"), key=lambda row: row["exchange_id"]
        )
        self.tries = {
            (r["sent_token"], r["path"], r["query"], r["attempt"]): r for r in exchanges
        }
        key = MasterKey(spark, live.SAMPLE_KEY)
        decrypted_cols = {
            kind: key.decrypt(f"{kind}_token_enc") for kind in ("access", "refresh")
        }
        token_rows = rows(
            read(spark, folder, TENANT_TOKENS).withColumns(decrypted_cols)
        )
        tokens = {row["empresa_id"]: row for row in token_rows}
        registry = {row["id"]: row for row in brute.load(folder, "clientes")}
        due_tenants = values(tenants_due(spark, folder), "id")
        self.tenants = {
            tenant: self.renew(registry[tenant], tokens.get(tenant, {}))
            for (tenant,) in due_tenants
        }

    def renew(self, registry_row: dict, token_row: dict) -> dict:
        state = {kind: token_row.get(kind) for kind in ("access", "refresh")}
        state |= {
            name: registry_row[name]
            for name in ("access_token_expira", "atualizado_em")
        }
        is_fresh = (state["access_token_expira"] or NOW) > NOW + timedelta(seconds=60)
        for kind in ("access", "refresh") if is_fresh else ("refresh",):
            if token_row.get(f"{kind}_token_enc") is not None and state[kind] is None:
                return state | {"outcome": "unreadable"}
            if kind == "access" and state[kind]:
                return state | {"outcome": "usable"}
        if not state["refresh"]:
            return state | {"outcome": "no_token"}
        exchange = self.tries.get(
            (state["refresh"], "/oauth2/token", "grant_type=refresh_token", 1)
        )
        grant = (
            brute.parse_json(exchange["body"])
            if exchange and (exchange["http_status"] or 500) < 400
            else {}
        )
        if not brute.text(grant, "access_token"):
            return state | {"outcome": "refused"}
        try:
            ttl_seconds = brute.integer(grant, "expires_in", 3600)
        except brute.MalformedValueError:
            ttl_seconds = 3600
        return {
            "outcome": "renewed",
            "access": brute.text(grant, "access_token"),
            "refresh": brute.text(grant, "refresh_token") or state["refresh"],
            "access_token_expira": NOW + timedelta(seconds=ttl_seconds),
            "atualizado_em": NOW,
        }

    def answer(self, request: Request) -> Response:
        query = urllib.parse.urlencode(sorted(request.parameters.items()))
        token = request.authorization.removeprefix("Bearer ")
        response = Response()
        for attempt in (1, 2, 3):
            if response.is_transient:
                exchange = self.tries.get(
                    (token, request.url, query, attempt), {"http_status": 404}
                )
                response = Response(exchange["http_status"], exchange.get("body"))
        return response

    def read_feed(self, tenant: str, endpoint: str) -> tuple[str, int, int]:
        state = self.tenants[tenant]
        client = ApiClient("", "", "", "")
        page_count = 0
        record_count = 0
        if state["outcome"] not in ("usable", "renewed"):
            return "unauthorized", 0, 0
        for scan in (scan for scan in SCANS if scan.endpoint == endpoint):
            page_no, page_records = 0, range(100)
            while len(page_records) >= 100:
                page_no += 1
                response = self.answer(
                    client.page(
                        state["access"], scan.path, scan.parameters(TODAY), page_no
                    )
                )
                body = brute.parse_json(response.body)
                if (
                    response.is_transient
                    or response.http_status >= 400
                    or body is brute.INVALID_JSON
                ):
                    return "error", page_count, record_count
                page_count, page_records = page_count + 1, brute.records_of(body)
                record_count += sum(
                    brute.coalesce_text(record, *brute.ID_FIELDS) is not None
                    for record in page_records
                )
        return "success", page_count, record_count


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def client(spark, sample) -> SerialClient:
    return SerialClient(spark, sample)


def test_token_renewal_matches_serial_client(spark, sample, client):
    def make_expected_row(tenant, access, refresh, **other_fields):
        tokens = {"access_sha256": access, "refresh_sha256": refresh}
        digests = {
            n: hashlib.sha256(t.encode()).hexdigest() if t else None
            for n, t in tokens.items()
        }
        return {"empresa_id": tenant, **digests, **other_fields}

    expected = [
        make_expected_row(tenant, **state) for tenant, state in client.tenants.items()
    ]
    assert len({row["outcome"] for row in expected}) == 5
    assert_same_rows(rows(live.renew_tokens(spark, sample)), expected)


def test_fetch_matches_serial_client(spark, sample, client):
    fetched_df = live.fetch_live_feeds(spark, sample)
    assert values(
        fetched_df, "empresa_id", "endpoint", "status", "pages_read", "registros"
    ) == sorted(
        (tenant, feed, *client.read_feed(tenant, feed))
        for tenant in client.tenants
        for feed in FEEDS
    )


def test_fetch_command_logs_every_failed_tenant_without_leaking_tokens(
    sample, client, tmp_path, monkeypatch, caplog
):
    monkeypatch.setenv(cli.MASTER_KEY_ENV_VAR, f"hex:{live.SAMPLE_KEY.hex()}")
    root = str(tmp_path / "warehouse")
    landing_path = str(tmp_path / "landing")
    options = [
        "--now",
        NOW.isoformat(),
        "--exchanges",
        f"{sample}/api_exchanges.parquet",
    ]
    assert cli.main(["load", root, "--export", sample]) == 0
    assert cli.main(["fetch", root, "--landing", landing_path, *options]) == 1
    for tenant, state in client.tenants.items():
        is_logged = (
            f"tenant {tenant} has no access token: {state['outcome']}" in caplog.text
        )
        assert is_logged == (state["outcome"] not in ("usable", "renewed"))

    assert "fake-" not in caplog.text
    for folder in (landing_path, f"{root}/pending_grants", f"{root}/tenant_tokens"):
        for path in Path(folder).rglob("*.parquet"):
            assert "fake-" not in repr(pq.ParquetFile(path).read().to_pylist())


def test_child_responses_are_matched_by_token_and_parent(spark):
    key = MasterKey.random(spark)
    path = "/financeiro/eventos-financeiros/7/parcelas"
    exchange_rows = [
        {"exchange_id": exchange_id, "sent_token": token, "body": f"[{exchange_id}]"}
        for exchange_id, token in enumerate(["own", "own", "other"])
    ]
    exchanges_df = make_dataframe(
        spark,
        API_EXCHANGES,
        exchange_rows,
        path=path,
        query="",
        attempt=1,
        http_status=200,
    )
    parents = (
        {"scan_no": parent_id, "evento_id": str(parent_id)} for parent_id in (7, 8)
    )
    scans_df = make_dataframe(spark, API_PAGES, parents, empresa_id="T", run_id=1)
    landed_df = RecordedService(exchanges_df, key).land_children(
        scans_df.select("empresa_id", "run_id", "scan_no", "evento_id"),
        lambda df: df.limit(1).withColumn(
            "access_token_enc", key.encrypt(F.lit("own"))
        ),
        new_scratch_path(spark, "landing"),
    )
    assert values(landed_df, "endpoint", "evento_id", "body") == [
        ("parcelas", "7", "[1]")
    ]
