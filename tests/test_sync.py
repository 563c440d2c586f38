"""Tests for the writes, isolation and idempotency of each sync step."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest

from ledgerspark import tables
from ledgerspark.feeds import PaginationConfig
from ledgerspark.operators.tenancy import KeySet
from ledgerspark.plans.mart import INCREMENTAL_REFRESH, refresh_mart
from ledgerspark.plans.run_log import RunLog
from ledgerspark.plans.staging import stage_children, stage_pages, stage_records
from ledgerspark.plans.sync import Step, Sync, SyncStopped, UnknownTenantError
from ledgerspark.queries.context import NOW
from ledgerspark.reports.runs import hourly_health
from ledgerspark.session import settings
from ledgerspark.sources.pages import PagedReader, RecordedSource
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import (
    API_PAGES,
    FEED_RECORDS,
    INSTALLMENTS,
    REGISTRY,
    RUN_LOG,
    STAGING,
)
from tests.books import (
    EARLIER,
    LATER,
    populate_warehouse,
    page,
    run,
    run_with_interruptions,
    make_feed_record,
    make_staging_row,
    snapshot_tables,
    tenant,
    get_written_partitions,
)
from tests.helpers import make_dataframe, count_shuffled_rows, values

SNAPSHOT_TABLES = (REGISTRY, *tables.TENANT_TABLES)


def test_pagination_is_configurable_and_reports_failure_reasons(spark):
    full_page = [{"id": 1}, {}]

    def make_attempts(tenant_id, page_no, *statuses, records=full_page):
        return [
            page(
                tenant_id,
                "vendas",
                records,
                page_no=page_no,
                attempt=attempt,
                http_status=status,
            )
            | ({} if status == 200 else {"body": "not now"})
            for attempt, status in enumerate(statuses, 1)
        ]

    responses = [
        *make_attempts("ends", 0, 429, 200)
        + make_attempts("ends", 1, 200, records=[])
        + make_attempts("ends", 2, 404),
        *make_attempts("exhausted", 0, None, 503, 200),
        *make_attempts("gap", 0, 200) + make_attempts("gap", 2, 200, records=[]),
        *make_attempts("refused", 0, 404, 200),
        page("html", "vendas", [], page_no=0, body="<html>"),
    ]
    config = PaginationConfig(first_page=0, page_size=2, max_attempts=2)
    scans_df = PagedReader(
        make_dataframe(spark, API_PAGES, responses * 2), config
    ).scans()
    assert values(
        scans_df, "empresa_id", "requests", "records_read", "awaited", "failure"
    ) == [
        ("ends", 3, 2, False, None),
        ("exhausted", 2, 0, False, "no answer in 2 tries, last: HTTP 503: not now"),
        ("gap", 1, 2, True, "try 1 is missing"),
        ("html", 1, 0, False, "the body is not JSON"),
        ("refused", 1, 0, False, "HTTP 404: not now"),
    ]


def test_long_feed_stops_at_first_partial_page(spark):
    responses = [
        page("T", "vendas", [{"id": n}] * (n != 513), page_no=n) for n in range(900)
    ]
    reader = PagedReader(
        make_dataframe(spark, API_PAGES, responses), PaginationConfig(page_size=1)
    )
    completed_df = reader.feeds.where("status = 'success'")
    assert values(completed_df, "endpoint", "pages_read", "registros") == [
        ("vendas", 513, 512)
    ]
    assert values(reader.feed_records(), "page_no") == [(n,) for n in range(1, 513)]


def test_only_changed_records_are_rewritten(spark, warehouse):
    populate_warehouse(
        warehouse,
        {STAGING: [make_staging_row("T", "vendas", id=key, v=1) for key in "abc"]},
    )
    batch = [("a", 2), ("a", 1.0), ("b", 2), ("d", 1), ("d", 2), (None, 1)]
    records = [
        make_feed_record("T", "vendas", 1, pos, v=v, id=key)
        for pos, (key, v) in enumerate(batch)
    ]
    stage_records(warehouse, make_dataframe(spark, FEED_RECORDS, records), NOW)
    assert values(
        warehouse.read(STAGING), "id_externo", "payload", "sincronizado_em"
    ) == [
        ("a", '{"id": "a", "v": 1}', EARLIER),
        ("b", '{"v": 2, "id": "b"}', NOW),
        ("c", '{"id": "c", "v": 1}', EARLIER),
        ("d", '{"v": 2, "id": "d"}', NOW),
    ]
    assert warehouse.read(STAGING).where("hash_payload IS NULL").isEmpty()

    replayed_df = make_dataframe(spark, FEED_RECORDS, records)
    assert (
        get_written_partitions(
            lambda: stage_records(warehouse, replayed_df, LATER), warehouse
        )
        == {}
    )


def test_failed_feed_is_fully_rolled_back_and_logged_once(spark, warehouse):
    full_page = [{"id": key} for key in range(100)]
    failed_page = page(
        "T", "vendas", [], page_no=2, http_status=401, body="token expired"
    )
    pages_df = make_dataframe(
        spark,
        API_PAGES,
        [*run("T", vendas=full_page, centros_custo=[{"id": 1}, {}]), failed_page],
    )
    imported_row = make_staging_row("T", "vendas", id=1, imported=True)
    populate_warehouse(
        warehouse,
        {RUN_LOG: [{"id": 40, "empresa_id": "other"}], STAGING: [imported_row]},
    )
    for now in (NOW, LATER):
        stage_pages(warehouse, pages_df, now)

    hashed_df = warehouse.read(STAGING).where("hash_payload IS NOT NULL")
    assert values(hashed_df, "endpoint", "sincronizado_em") == [
        ("centros_custo", NOW),
        ("vendas", EARLIER),
    ]
    log_df = warehouse.read(RUN_LOG)
    assert len(set(values(log_df, "id"))) == log_df.count() == 7
    assert values(
        log_df.where("registros > 0"),
        "endpoint",
        "status",
        "registros",
        "mensagem_erro",
    ) == [
        ("centros_custo", "success", 1, None),
        (
            "vendas",
            "error",
            100,
            "/venda/busca, scan 1, page 2: HTTP 401: token expired",
        ),
    ]


def test_feed_completed_after_initial_load_is_staged_and_logged_once(spark, warehouse):
    early_pages = [
        page("T", "centros_custo", [{"id": 1}]),
        page("T", "categorias", [], http_status=404),
    ]
    late_pages = [
        page("T", "vendas", [], http_status=503),
        page(
            "T", "vendas", [{"id": 7}], attempt=2, fetched_at=NOW + timedelta(seconds=3)
        ),
        page("T", "vendas", [], attempt=3, fetched_at=LATER),
    ]
    for batch in (early_pages, late_pages):
        stage_pages(warehouse, make_dataframe(spark, API_PAGES, batch), NOW)
    assert values(warehouse.read(STAGING), "endpoint") == [
        ("centros_custo",),
        ("vendas",),
    ]
    log_df = warehouse.read(RUN_LOG)
    assert values(log_df.groupBy("status").count()) == [("error", 4), ("success", 2)]
    assert log_df.where("mensagem_erro LIKE '%HTTP 404%'").count() == 1
    assert values(
        hourly_health(log_df).where("endpoint = 'vendas'"), "slowest_micros"
    ) == [(3e6,)]

    all_pages_df = make_dataframe(spark, API_PAGES, early_pages + late_pages)
    assert (
        get_written_partitions(
            lambda: stage_pages(warehouse, all_pages_df, LATER), warehouse
        )
        == {}
    )


@pytest.mark.parametrize("most_keys", [3, 100])
def test_restart_skips_loaded_feeds_without_shuffling_their_pages(
    spark, warehouse, monkeypatch, most_keys
):
    monkeypatch.setattr(
        KeySet, "is_broadcast", property(lambda keys: len(keys) <= most_keys)
    )
    responses = run("T", vendas=[{"id": 1}], categorias=[{"id": 2}])
    log_rows = [
        response | {"status": "success"}
        for response in responses
        if response["endpoint"] != "vendas"
    ]
    populate_warehouse(warehouse, {RUN_LOG: log_rows})
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        patch("ledgerspark.plans.staging.PagedReader", wraps=PagedReader) as reader_spy,
    ):
        stage_pages(warehouse, make_dataframe(spark, API_PAGES, responses), NOW)
        reprocessed_df = reader_spy.call_args.args[0]
        assert count_shuffled_rows(reprocessed_df, "body") == 0
    assert values(reprocessed_df, "endpoint") == [("vendas",)]
    assert values(warehouse.read(STAGING), "endpoint", "id_externo") == [
        ("vendas", "1")
    ]


def test_run_log_prunes_other_weeks_and_buckets(spark, warehouse):
    week_micros = 7 * 24 * 3600 * 10**6
    runs = [
        {"empresa_id": t, "run_id": run_id}
        for t in "ab"
        for run_id in (None, 1, 3 * week_micros)
    ]
    run_log = RunLog(
        populate_warehouse(warehouse, {RUN_LOG: runs}),
        make_dataframe(spark, RUN_LOG, runs[-1:]),
    )
    assert len(warehouse.read(RUN_LOG).inputFiles()) == 6
    assert len(run_log.successes().inputFiles()) == 1


@pytest.fixture
def job(spark, warehouse) -> Sync:
    """Return a sync job with three due tenants (one with a malformed amount) and one not due."""
    tenant_ids = ("good", "faulty", "emptied", "resting")
    old_fact = {"parcela_id": "old", "evento_id": "old", "tipo": "PAGAR"}
    rows_by_table = {
        REGISTRY: [
            tenant(t, ultimo_sync_em=NOW if t == "resting" else EARLIER)
            for t in tenant_ids
        ],
        STAGING: [
            make_staging_row("good", "contas_pagar", id="kept"),
            make_staging_row("resting", "vendas", id=1),
        ],
        INSTALLMENTS: [
            {"empresa_id": tenant_id, **old_fact} for tenant_id in tenant_ids
        ],
    }
    amounts = {"good": 5, "faulty": "five", "resting": 5}
    responses = [
        response
        for tenant_id, total in amounts.items()
        for response in run(
            tenant_id,
            contas_receber=[{"id": "new", "total": total}],
            categorias=[{"id": 1}],
        )
    ]
    return Sync(
        populate_warehouse(warehouse, rows_by_table),
        RecordedSource(make_dataframe(spark, API_PAGES, responses)),
    )


def test_sync_resumes_after_each_step_and_isolates_tenants(job):
    warehouse = job.warehouse
    not_due_snapshot = snapshot_tables(warehouse, *SNAPSHOT_TABLES, tenant_id="resting")
    initial_snapshot = snapshot_tables(warehouse, REGISTRY, INSTALLMENTS)

    with pytest.raises(SyncStopped):
        replace(job, stop_after=Step.STAGING).due_tenants(NOW)
    assert snapshot_tables(warehouse, REGISTRY, INSTALLMENTS) == initial_snapshot
    staged_snapshot = snapshot_tables(warehouse, STAGING, RUN_LOG)

    with pytest.raises(SyncStopped):
        replace(job, stop_after=Step.MART).due_tenants(NOW)
    assert snapshot_tables(warehouse, REGISTRY).items() <= initial_snapshot.items()

    assert values(
        job.due_tenants(NOW).summary(), "empresa_id", "mart", "ultimo_sync_em"
    ) == [
        ("emptied", "success", NOW),
        ("faulty", "error", EARLIER),
        ("good", "success", NOW),
    ]
    assert snapshot_tables(warehouse, STAGING, RUN_LOG) == staged_snapshot
    assert (
        snapshot_tables(warehouse, *SNAPSHOT_TABLES, tenant_id="resting")
        == not_due_snapshot
    )
    assert values(warehouse.read(INSTALLMENTS), "empresa_id", "parcela_id") == [
        ("faulty", "old"),
        ("good", "kept"),
        ("good", "new"),
        ("resting", "old"),
    ]
    assert values(warehouse.read(tables.CATEGORIES), "empresa_id") == [("good",)]
    assert values(warehouse.read(tables.PAYLOAD_REJECTS)) == [
        ("faulty", "contas_receber", "new", "total", "malformed", "five")
    ]

    final_snapshot = snapshot_tables(warehouse, *SNAPSHOT_TABLES)
    job.due_tenants(NOW)
    assert snapshot_tables(warehouse, *SNAPSHOT_TABLES) == final_snapshot


def test_sync_interrupted_between_table_writes_matches_uninterrupted_sync(
    spark, job, tmp_path
):
    output_tables = (*SNAPSHOT_TABLES, tables.PAYLOAD_REJECTS)
    baseline_job = replace(
        job, warehouse=Warehouse(spark, tmp_path / "smooth", job.warehouse)
    )
    baseline_job.due_tenants(NOW)
    expected = snapshot_tables(baseline_job.warehouse, *output_tables)
    initial_registry = snapshot_tables(job.warehouse, REGISTRY)

    def assert_registry_unchanged():
        assert snapshot_tables(job.warehouse, REGISTRY) == initial_registry

    write_order = run_with_interruptions(
        lambda: job.due_tenants(NOW), assert_registry_unchanged
    )
    assert write_order[:2] + write_order[-2:] == [
        STAGING,
        RUN_LOG,
        tables.MART_SOURCES,
        REGISTRY,
    ]
    assert snapshot_tables(job.warehouse, *output_tables) == expected


def test_incremental_sync_writes_only_affected_partitions(spark, warehouse):
    populate_warehouse(warehouse, {REGISTRY: [tenant("a"), tenant("b")]})

    def run_sync(run_id, **totals):
        payables = [{"id": 1, "total": 1}]
        runs = (
            run(
                t, run_id, vendas=[{"id": 1, "total": totals[t]}], contas_pagar=payables
            )
            for t in "ab"
        )
        job = Sync(
            warehouse, RecordedSource(make_dataframe(spark, API_PAGES, sum(runs, [])))
        )
        written_partitions = get_written_partitions(
            lambda: job.due_tenants(NOW + timedelta(days=run_id)), warehouse
        )
        assert (
            len(written_partitions.pop(REGISTRY.name))
            == len(written_partitions.pop(RUN_LOG.name))
            == 2
        )
        return written_partitions

    run_sync(1, a=5, b=5)
    assert run_sync(2, a=5.0, b=5) == {}
    assert run_sync(3, a=6, b=5) == {
        "raw_eventos": ["3-vendas"],
        "fato_venda": ["3"],
        "mart_sources": ["3"],
    }
    assert values(warehouse.read(tables.SALES), "empresa_id", "valor_total") == [
        ("a", 6),
        ("b", 5),
    ]
    timestamps = values(warehouse.read(REGISTRY), "ultimo_sync_em", "atualizado_em")
    assert timestamps == [(NOW + timedelta(days=3),) * 2] * 2


def test_mart_is_rebuilt_when_mapping_changes(warehouse):
    populate_warehouse(
        warehouse, {STAGING: [make_staging_row("T", "vendas", id=1, total=5, pago=2)]}
    )
    refresh_mart(warehouse)
    assert values(warehouse.read(tables.SALES), "valor_pago") == [(None,)]
    refresh_mart(warehouse, loads=INCREMENTAL_REFRESH)
    assert values(warehouse.read(tables.SALES), "valor_pago") == [(2,)]


def test_single_tenant_sync_ignores_schedule(job):
    with pytest.raises(UnknownTenantError):
        job.one_tenant("stranger", LATER)
    other_tenant_snapshot = snapshot_tables(
        job.warehouse, REGISTRY, RUN_LOG, INSTALLMENTS, tenant_id="good"
    )
    summary_df = job.one_tenant("resting", LATER).summary()
    assert values(
        summary_df, "empresa_id", "feeds_ok", "qtd_vendas", "ultimo_sync_em"
    ) == [("resting", 6, 1, LATER)]
    assert (
        snapshot_tables(
            job.warehouse, REGISTRY, RUN_LOG, INSTALLMENTS, tenant_id="good"
        )
        == other_tenant_snapshot
    )


def test_reparented_child_is_detected_as_changed(spark, warehouse):
    populate_warehouse(
        warehouse,
        {
            STAGING: [
                make_staging_row("T", "contas_pagar", id=parent_id)
                for parent_id in "ab"
            ]
        },
    )
    for run_id, (parent_id, now) in enumerate([("a", NOW), ("b", LATER)]):
        responses = [
            page(
                "T",
                "parcelas",
                [{"id": "moves"}],
                run_id=run_id,
                scan_no=1,
                evento_id=parent_id,
            ),
            page(
                "T",
                "parcelas",
                [{"id": "stays"}],
                run_id=run_id,
                scan_no=2,
                evento_id="a",
            ),
            page(
                "T",
                "parcelas",
                [{"id": "lost"}],
                run_id=run_id,
                scan_no=3,
                evento_id="unknown",
            ),
        ]
        pages_df = make_dataframe(spark, API_PAGES, responses * 2)
        stage_children(warehouse, pages_df, RecordedSource(pages_df), now)
    children_df = warehouse.read(STAGING).where("endpoint = 'parcelas'")
    assert values(children_df, "id_externo", "sincronizado_em") == [
        ("moves", LATER),
        ("stays", NOW),
    ]
    assert values(warehouse.read(RUN_LOG), "run_id", "endpoint", "registros") == [
        (0, "parcelas", 2),
        (1, "parcelas", 2),
    ]
