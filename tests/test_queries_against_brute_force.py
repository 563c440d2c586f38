"""Compare the JSON queries with the row-by-row reference implementation in ``brute_force``."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from itertools import groupby

import pytest

from ledgerspark.functions.ledger import FLOWS
from ledgerspark.queries.context import TODAY
from ledgerspark.tables import FEED_KEY, POSITION, RECORD_KEY, SCAN_KEY
from tests import brute_force as brute
from tests.helpers import assert_same_rows


@pytest.fixture
def books(export) -> brute.ReferenceWarehouse:
    return brute.ReferenceWarehouse(export)


def make_row_dict(columns, values) -> dict:
    return dict(zip(columns, values or [None] * len(columns), strict=True))


def get_key_and_position(version: brute.RecordVersion) -> dict:
    return make_row_dict(RECORD_KEY, version.key) | make_row_dict(
        POSITION, version.position
    )


def normalize_payloads(result) -> list[dict]:
    return [
        row | {"payload": brute.content(brute.parse_json(row["payload"]))}
        for row in result.rows
    ]


def get_recorded_tenants(warehouse: brute.ReferenceWarehouse) -> set[str]:
    return {tenant for tenant, _ in warehouse.recording.runs}


def get_largest_tenant(warehouse: brute.ReferenceWarehouse, candidates) -> str:
    row_counts = Counter(tenant for tenant, _, _ in warehouse.staging)
    return min(
        candidates or row_counts, key=lambda tenant: (-row_counts[tenant], tenant)
    )


def test_paged_scan(result, books):
    expected = []
    for scan_key in {key[:4] for key in books.recording.tries if key[2] != "parcelas"}:
        scan = books.recording.read(*scan_key[:3], scans=scan_key[3:])
        outcome = (
            "success" if scan.ok else "error",
            scan.requests,
            scan.pages,
            len(scan.records),
        )
        columns = (*SCAN_KEY, "status", "requests", "pages_read", "records_read")
        expected.append(make_row_dict(columns, scan_key + outcome))
    assert_same_rows(result.rows, expected)


def test_unwrap_envelope(result, books):
    expected = [
        make_row_dict((*SCAN_KEY, "page_no", "attempt", "pos"), (*key, pos))
        | {
            "id_externo": brute.coalesce_text(record, *brute.ID_FIELDS),
            "payload": brute.content(record),
        }
        for key, row in books.recording.tries.items()
        if row["http_status"] is not None and row["http_status"] < 400
        for pos, record in enumerate(brute.records_of(brute.parse_json(row["body"])), 1)
    ]
    assert_same_rows(normalize_payloads(result), expected)


def test_feed_union(result, books):
    expected = [
        {"empresa_id": tenant, "endpoint": feed, "payload": brute.content(record)}
        | make_row_dict(POSITION, position)
        for (tenant, _, feed), feed_result in books.recording.feeds().items()
        if feed_result.ok
        for position, record in feed_result.records.items()
    ]
    assert all([row.pop("landed_at") for row in result.rows])
    assert_same_rows(normalize_payloads(result), expected)


def test_sync_log(result, books):
    for entry in result.rows:
        message = entry.pop("mensagem_erro")
        assert message if entry["status"] == "error" else message is None
    expected = [
        make_row_dict(FEED_KEY, feed_key)
        | {
            "status": "success" if feed_result.ok else "error",
            "registros": len(feed_result.ids()),
        }
        for feed_key, feed_result in books.recording.feeds().items()
    ]
    assert_same_rows(result.rows, expected)


def test_scan_ledger_window(result, export):
    expected = {}
    for row in brute.load(export, "feed_records"):
        record = brute.parse_json(row["payload"])
        with suppress(brute.MalformedValueError):
            due_date = brute.day(record, "data_vencimento")
            in_window = due_date and TODAY - timedelta(
                1095
            ) <= due_date <= TODAY + timedelta(730)
            if in_window and row["endpoint"] in brute.INSTALLMENT_TYPE_BY_ENDPOINT:
                key = (
                    row["empresa_id"],
                    brute.INSTALLMENT_TYPE_BY_ENDPOINT[row["endpoint"]],
                    *map(row.get, POSITION),
                )
                expected[key] = (
                    *key,
                    brute.coalesce_text(record, *brute.ID_FIELDS),
                    due_date,
                )
    assert_same_rows(
        result.rows, (make_row_dict(result.columns, row) for row in expected.values())
    )


def test_scan_staging(result, export, books):
    tenant = get_largest_tenant(books, None)
    expected = [
        row
        for row in brute.load(export, "raw_eventos")
        if row["empresa_id"] == tenant
        and row["endpoint"] in brute.INSTALLMENT_TYPE_BY_ENDPOINT
    ]
    assert_same_rows(result.rows, expected)


def test_payload_hash(result, export):
    versions = brute.load_feed_versions(export)
    hashes = {
        tuple(map(row.get, RECORD_KEY + POSITION)): row.pop("hash_payload")
        for row in result.rows
    }
    payload_counts = Counter((v.key, brute.content(v.record)) for v in versions)
    assert_same_rows(
        result.rows,
        (
            get_key_and_position(v)
            | {"copies": payload_counts[v.key, brute.content(v.record)]}
            for v in versions
        ),
    )
    pairs = {(hashes[v.key + v.position], brute.content(v.record)) for v in versions}
    assert (
        len(pairs)
        == len({digest for digest, _ in pairs})
        == len({content for _, content in pairs})
    )
    assert all(re.fullmatch("[0-9a-f]{64}", digest) for digest in hashes.values())


def test_detect_changes(result, export, books):
    batch = brute.get_latest_versions(brute.load_feed_versions(export))
    batch_feeds = {key[:2] for key in batch}
    expected = {
        key: ("absent", None) for key in books.staging if key[:2] in batch_feeds
    }
    for key, version in batch.items():
        change_type = "inserted"
        if key in books.staging:
            is_unchanged = brute.content(books.staging[key].record) == brute.content(
                version.record
            )
            change_type = "unchanged" if is_unchanged else "changed"
        expected[key] = (change_type, version.position[0])
    assert_same_rows(
        result.rows, (make_row_dict(result.columns, k + v) for k, v in expected.items())
    )


def test_record_history(result, export):
    expected = []
    sorted_versions = sorted(
        brute.load_feed_versions(export), key=lambda version: version.key
    )
    for key, versions in groupby(sorted_versions, lambda version: version.key):
        streaks = [
            list(streak)
            for _, streak in groupby(versions, lambda v: brute.content(v.record))
        ]
        starts = [streak[0].position[0] for streak in streaks] + [None]
        expected += [
            (
                *key,
                version_no,
                starts[version_no - 1],
                streak[-1].position[0],
                len(streak),
                starts[version_no],
                streak[0].payload,
            )
            for version_no, streak in enumerate(streaks, 1)
        ]
    assert_same_rows(
        result.rows, (make_row_dict(result.columns, row) for row in expected)
    )


def test_stage_upsert(result, export, books):
    books.merge(brute.load_feed_versions(export))
    expected = [
        make_row_dict(RECORD_KEY, key)
        | {"payload": version.payload, "sincronizado_em": version.written_at}
        for key, version in books.staging.items()
    ]
    assert_same_rows(result.rows, expected)


def test_stage_feeds(result, books):
    books.stage_feeds(get_recorded_tenants(books))
    expected = [
        get_key_and_position(v)
        | {"payload": brute.content(v.record), "sincronizado_em": v.written_at}
        for v in books.staging.values()
    ]
    assert_same_rows(normalize_payloads(result), expected)


def test_expand_installments(result, books):
    expected = [
        {
            "empresa_id": tenant,
            "id_externo": installment_id,
            "evento_id": version.record["_evento_id"],
            "evento_tipo": version.record["_evento_tipo"],
            "run_id": version.position[0],
            "payload": brute.content(version.record),
        }
        for (tenant, _, installment_id), version in brute.get_latest_versions(
            books.children()
        ).items()
    ]
    assert_same_rows(normalize_payloads(result), expected)


def test_payload_field_profile(result, books):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    field_occurrences = defaultdict(list)
    row_counts = Counter(feed for _, feed, _ in books.staging)
    for (tenant, feed, _), version in books.staging.items():
        for field, value in (
            version.record.items() if isinstance(version.record, dict) else ()
        ):
            json_type = json_types.get(type(value), "number")
            field_occurrences[feed, field, json_type].append(
                (tenant, value in ("", [], {}))
            )
    expected = [
        (
            *key,
            len(occurrences),
            len(dict(occurrences)),
            sum(is_empty for _, is_empty in occurrences),
            len(occurrences) / row_counts[key[0]],
        )
        for key, occurrences in field_occurrences.items()
    ]
    assert_same_rows(
        result.rows, (make_row_dict(result.columns, row) for row in expected)
    )


@pytest.mark.parametrize(
    ("name", "mappings"),
    [
        ("build_mart", brute.FULL_MAPPERS),
        ("build_mart_incremental", brute.INCREMENTAL_MAPPERS),
    ],
    ids=["full", "incremental"],
)
def test_build_mart(result, books, name, mappings):
    staged_tenants = {tenant for tenant, _, _ in books.staging}
    all_tenants = staged_tenants | {
        tenant for table in books.mart.values() for tenant, _ in table
    }
    books.refresh(staged_tenants, mappings)
    assert_same_rows(result.rows, books.figures(all_tenants, result.columns))


def test_sync_due_tenants(result, books):
    due_tenants = books.due()
    books.sync(due_tenants)
    assert_same_rows(result.rows, books.figures(due_tenants, result.columns))


def test_sync_one_tenant(result, books):
    tenant = get_largest_tenant(books, books.registry)
    books.sync({tenant})
    expected = [
        row for key, row in books.mart["fato_parcela"].items() if key[0] == tenant
    ]
    assert_same_rows(result.rows, expected)


def test_sync_on_demand(result, export, books):
    def get_outcome(tenant):
        if tenant not in books.registry:
            return "unknown"
        if not books.registry[tenant]["ativo"]:
            return "inactive"
        return (
            "no_token"
            if books.registry[tenant]["refresh_token_enc"] is None
            else "accepted"
        )

    requests = brute.load(export, "tenant_requests")
    tenant_by_request = {
        row["request_id"]: row["empresa_id"]
        for row in requests
        if row["acao"] == "sync"
    }
    accepted_tenants = {
        tenant
        for tenant in tenant_by_request.values()
        if get_outcome(tenant) == "accepted"
    }
    books.sync(accepted_tenants)
    columns = ("feeds_failed", "mart", "qtd_parcelas", "qtd_vendas")
    metrics_by_tenant = dict(
        zip(accepted_tenants, books.figures(accepted_tenants, columns))
    )
    expected = [
        {"request_id": request_id, "empresa_id": tenant, "outcome": get_outcome(tenant)}
        | metrics_by_tenant.get(tenant, dict.fromkeys(columns))
        for request_id, tenant in tenant_by_request.items()
    ]
    assert_same_rows(result.rows, expected)


def test_sync_restart(result, export, books):
    books.sync(books.due())
    log_counts = Counter(
        row["empresa_id"] for row in brute.load(export, "sync_control")
    )
    log_counts.update(
        {tenant: feeds.total() for tenant, feeds in books.feed_outcomes.items()}
    )
    expected = books.figures(books.registry, result.columns)
    assert_same_rows(
        result.rows,
        (row | {"log_rows": log_counts[row["empresa_id"]]} for row in expected),
    )


def test_sync_child_installments(result, books):
    tenants = get_recorded_tenants(books)
    books.stage_feeds(tenants, brute.FLAT_ID_FIELDS)
    books.merge(books.children())
    books.refresh(tenants, brute.FLAT_MAPPERS)
    assert_same_rows(result.rows, books.figures(tenants, result.columns))


def test_stream_pages(result, books):
    expected = [
        (
            *feed_key,
            feed_result.pages,
            len(feed_result.ids()),
            len(set(feed_result.ids())),
        )
        for feed_key, feed_result in books.recording.feeds().items()
        if feed_result.ok
    ]
    assert_same_rows(
        result.rows, (make_row_dict(result.columns, row) for row in expected)
    )


def test_stream_staging(result, export, books):
    final_staging = books.staging | brute.get_latest_versions(
        brute.load_feed_versions(export)
    )
    expected = [
        get_key_and_position(v) | {"payload": brute.content(v.record)}
        for v in final_staging.values()
    ]
    assert_same_rows(normalize_payloads(result), expected)


def test_stream_mart(result, export, books):
    tenants = {row["empresa_id"] for row in brute.load(export, "feed_records")}
    books.merge(brute.load_feed_versions(export))
    books.refresh(tenants)
    expected = [
        row if row["mart"] == "success" else row | dict.fromkeys(result.columns[2:])
        for row in books.figures(tenants, result.columns)
    ]
    assert_same_rows(result.rows, expected)


def test_stream_cash_flow(result, export):
    daily_totals = defaultdict(lambda: dict.fromkeys((*FLOWS, "qtd_parcelas"), 0))
    for (tenant, feed, record_id), version in brute.get_latest_versions(
        brute.load_feed_versions(export)
    ).items():
        with suppress(brute.MalformedValueError):
            if feed in brute.INSTALLMENT_TYPE_BY_ENDPOINT:
                row = brute.installment(version.record, feed, record_id)
                payment_date = row["data_pagamento"]
                direction = "entrada" if row["tipo"] == "RECEBER" else "saida"
                flow_type, amount_column = (
                    ("realizada", "valor_pago")
                    if payment_date
                    else ("prevista", "valor_previsto")
                )
                totals = daily_totals[tenant, payment_date or row["data_vencimento"]]
                totals[f"{direction}_{flow_type}"] += row[amount_column] or 0
                totals["qtd_parcelas"] += 1
    expected = [
        make_row_dict(("empresa_id", "data_ref"), key) | totals
        for key, totals in daily_totals.items()
    ]
    assert_same_rows(result.rows, expected)
