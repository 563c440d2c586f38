"""Tests for live API ingestion using a stub transport function. All hosts and tokens are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerspark.feeds import PaginationConfig
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.plans.credentials import Vault
from ledgerspark.plans.fetch import LiveSource, fetch_due_feeds
from ledgerspark.plans.sync import FLAT, Sync, due_tenants
from ledgerspark.queries.context import NOW
from ledgerspark.sources.api import Response, ApiClient, HttpTransport, Request
from ledgerspark.sources.live import Fetcher
from ledgerspark.tables import INSTALLMENTS, REGISTRY, RUN_LOG
from tests.books import LATER, run_with_interruptions, tenant
from tests.helpers import make_dataframe, rows, values

API_URL = "https://api.invalid"
CLIENT = ApiClient(API_URL, "https://auth.invalid/token", "app", "secret")
PAGING_RULES = PaginationConfig(page_size=2)
SALES_COUNT = 25


def accounting_api(request: Request) -> Response:
    """Serve 25 sales and one payable with one installment, echoing the request in each page."""
    if request.form:
        tokens = {"access_token": "fresh", "refresh_token": "next", "expires_in": 600}
        return Response(
            200 if request.form["refresh_token"] == "good" else 400, json.dumps(tokens)
        )
    path = request.url.removeprefix(API_URL)
    params = request.parameters
    if request.authorization not in ("Bearer fresh", "Bearer stored"):
        return Response(401, "{}")
    if path == "/centro-de-custo":
        return Response(erro="timed out")
    if path == "/financeiro/eventos-financeiros/a%2F1/parcelas":
        return Response(200, '[{"identificador": "child", "valor": 5}]')
    records = [{"id": "a/1"}] if "a-pagar" in path else []
    if path == "/venda/busca":
        offset = (params["pagina"] - 1) * params["tamanho_pagina"]
        records = [{"id": sale_id} for sale_id in range(SALES_COUNT)][offset:][
            : params["tamanho_pagina"]
        ]
    return Response(
        200, json.dumps({"asked": {"path": path, **params}, "itens": records})
    )


@pytest.mark.parametrize(
    ("statuses", "tries", "waits"),
    [
        ([200], 1, []),
        ([404, 200], 1, []),
        ([429, None, 200], 3, [1, 2]),
        ([500] * 9, 6, [1, 2, 4, 8, 10]),
    ],
)
def test_retries_transient_failures_with_exponential_backoff(statuses, tries, waits):
    status_iter, sleep_calls = iter(statuses), []
    client = replace(
        CLIENT,
        transport=lambda _: Response(next(status_iter)),
        rules=PaginationConfig(max_attempts=6),
        sleep=sleep_calls.append,
    )
    assert len(list(client.tries(client.get("token", "/x")))) == tries
    assert sleep_calls == waits


@pytest.mark.parametrize(
    ("asked", "wait"),
    [("30", 30), ("0", 1), ("soon", 1), ("Fri, 31 Dec 2999 23:59:59 GMT", 300)],
)
def test_retry_after_header_can_extend_backoff(asked, wait):
    responses = iter([Response(429, retry_after=asked), Response(200)])
    sleep_calls = []
    client = replace(
        CLIENT, transport=lambda _: next(responses), sleep=sleep_calls.append
    )
    assert len(list(client.tries(client.get("token", "/x")))) == 2
    assert sleep_calls == [wait]


@pytest.mark.parametrize(
    ("body", "count"),
    [
        ("[1, 2]", 2),
        ('{"data": [1], "itens": []}', 0),
        ('{"z": [1], "a": []}', 1),
        ("<html>", 0),
    ],
)
def test_record_count(body, count):
    assert Response(200, body).record_count() == count


def test_http_transport_converts_exceptions_to_responses(monkeypatch):
    rate_limit_error = urllib.error.HTTPError(
        API_URL, 429, "slow down", {"Retry-After": "7"}, io.BytesIO("não".encode())
    )
    errors = [rate_limit_error, TimeoutError("slow")]
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    response = HttpTransport()(CLIENT.page("token", "/x", {"tipo": "A B"}, 3))
    assert response == Response(429, "não", retry_after="7")
    assert CLIENT.refresh("r/1") == Response(erro="TimeoutError: slow")
    assert [
        (r.full_url, r.data, r.get_header("Authorization")) for r in sent_requests
    ] == [
        (f"{API_URL}/x?tipo=A+B&pagina=3&tamanho_pagina=100", None, "Bearer token"),
        (
            CLIENT.token_url,
            b"grant_type=refresh_token&refresh_token=r%2F1",
            "Basic YXBwOnNlY3JldA==",
        ),
    ]


@pytest.fixture
def source(spark, warehouse, tmp_path) -> LiveSource:
    key = MasterKey.random(spark)
    registry_rows = [
        tenant(
            "usable",
            access_token_enc=b"stored",
            access_token_expira=LATER,
            refresh_token_enc=b"good",
        ),
        tenant(
            "expired",
            access_token_enc=b"old",
            access_token_expira=NOW,
            refresh_token_enc=b"good",
        ),
        tenant("revoked"),
        tenant("paused", sync_ativo=False, refresh_token_enc=b"good"),
    ]
    encrypted_columns = {
        c: key.encrypt(F.col(c).cast("string"))
        for c in ("access_token_enc", "refresh_token_enc")
    }
    warehouse.replace(
        REGISTRY,
        make_dataframe(spark, REGISTRY, registry_rows).withColumns(encrypted_columns),
    )
    client = replace(
        CLIENT, transport=accounting_api, rules=PAGING_RULES, sleep=lambda _: None
    )
    overrides = {"contas_receber": {"data_vencimento_de": "2024-01-01"}}
    fetcher = Fetcher(client, key, overrides, pages_per_task=3)
    return LiveSource(Vault(warehouse), fetcher, str(tmp_path / "landing"), lambda: NOW)


def test_fetches_due_feeds_with_filters_into_landing_zone(spark, source):
    fetch_log_df = fetch_due_feeds(source)
    assert values(
        fetch_log_df.where("endpoint = 'vendas'"), "empresa_id", "status", "registros"
    ) == [
        ("expired", "success", SALES_COUNT),
        ("revoked", "unauthorized", 0),
        ("usable", "success", SALES_COUNT),
    ]
    message = "/centro-de-custo, scan 1, page 1: no answer in 3 tries, last: timed out"
    failure = ("centros_custo", message)
    assert (
        values(fetch_log_df.where("status = 'error'"), "endpoint", "mensagem_erro")
        == [failure] * 2
    )

    landing_df = spark.read.parquet(source.landing, recursiveFileLookup=True)
    responses = rows(landing_df.where("empresa_id = 'usable' AND http_status = 200"))
    requests = [json.loads(response["body"])["asked"] for response in responses]
    sales_pages = sorted(
        request["pagina"] for request in requests if "venda" in request["path"]
    )
    assert sales_pages == [*range(1, 14), 16, 19]
    assert sorted(
        list(request.values())[:-2] for request in requests if request["pagina"] == 1
    ) == [
        ["/categorias", "DESPESA"],
        ["/categorias", "RECEITA"],
        ["/conta-financeira", "TODOS"],
        [
            "/financeiro/eventos-financeiros/contas-a-pagar/buscar",
            "2021-04-01",
            "2026-03-31",
        ],
        [
            "/financeiro/eventos-financeiros/contas-a-receber/buscar",
            "2024-01-01",
            "2026-03-31",
        ],
        ["/venda/busca"],
    ]

    refreshed_df = source.vault.warehouse.read(REGISTRY, "expired")
    assert values(
        refreshed_df.select(source.service.key.decrypt("refresh_token_enc"))
    ) == [("next",)]


def test_sync_accepts_live_source_in_place_of_recording(source):
    warehouse = source.vault.warehouse
    summary_df = (
        Sync(warehouse, source, replace(FLAT, rules=PAGING_RULES))
        .due_tenants(NOW)
        .summary()
    )
    assert values(
        summary_df, "empresa_id", "feeds_failed", "mart", "qtd_vendas", "ultimo_sync_em"
    ) == [
        ("expired", 1, "success", SALES_COUNT, NOW),
        ("revoked", 0, "untouched", 0, None),
        ("usable", 1, "success", SALES_COUNT, NOW),
    ]
    installments_df = warehouse.read(INSTALLMENTS, "usable")
    assert values(installments_df, "parcela_id", "evento_id", "tipo") == [
        ("child", "a/1", "PAGAR")
    ]
    assert warehouse.read(RUN_LOG, "usable").count() == 7
    ((tenant_id, reason),) = values(
        summary_df.select("empresa_id", "token_failure").dropna()
    )
    assert tenant_id == "revoked"
    assert reason.startswith(
        'refused: HTTP 400: {"access_token": "[token]", "refresh_token": "[token]"'
    )


def test_scan_resumes_after_refreshing_token_that_expires_mid_scan(source):
    def expiring_token_transport(request: Request) -> Response:
        is_expired = (
            request.parameters.get("pagina", 0) > 1
            and "stored" in request.authorization
        )
        return Response(401) if is_expired else accounting_api(request)

    timestamps = iter([NOW, NOW])
    fetcher = replace(
        source.service,
        client=replace(source.service.client, transport=expiring_token_transport),
    )
    expiring_source = LiveSource(
        source.vault, fetcher, source.landing, lambda: next(timestamps, LATER)
    )
    sales_log_df = fetch_due_feeds(expiring_source).where(
        "empresa_id = 'usable' AND endpoint = 'vendas'"
    )
    assert values(sales_log_df, "status", "registros") == [("success", SALES_COUNT)]
    refreshed_df = source.vault.warehouse.read(REGISTRY, "usable")
    assert values(refreshed_df, "access_token_expira") == [
        (LATER + timedelta(seconds=600),)
    ]


def test_recovers_tokens_after_failed_registry_write_without_second_refresh(source):
    token_store = source.vault
    services = [source.service]
    rejecting_service = replace(
        source.service, client=replace(CLIENT, transport=lambda _: Response(400))
    )
    due = due_tenants(token_store.warehouse, NOW)
    run_with_interruptions(
        lambda: token_store.renew(due, services[-1], NOW),
        lambda: services.append(rejecting_service),
    )
    assert len(services) == 2
    registry_df = token_store.warehouse.read(REGISTRY, "expired")
    assert values(
        registry_df.select(
            rejecting_service.key.decrypt("refresh_token_enc"), "atualizado_em"
        )
    ) == [("next", NOW)]
