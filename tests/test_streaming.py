"""Tests for streams with late, duplicate and replayed input, restarting before every batch."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark import tables
from ledgerspark.feeds import PaginationConfig
from ledgerspark.operators.tenancy import KeySet
from ledgerspark.queries.context import NOW
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming.cash_flow import CashFlowStream
from ledgerspark.streaming.health import HealthStream
from ledgerspark.streaming.pages import PageStream
from ledgerspark.streaming.staging import MartStream, StagingStream
from ledgerspark.tables import (
    CASH_FLOW,
    CLOSED_FEEDS,
    INSTALLMENTS,
    PENDING_PAGES,
    STAGING,
)
from tests.books import (
    EARLIER,
    populate_warehouse,
    page,
    run_with_interruptions,
    make_feed_record,
    count_write_shuffle_rows,
    make_staging_row,
    get_written_partitions,
)
from tests.helpers import make_dataframe, values


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the landing directory and runs a job on them.

    With ``replay``, the job first fails after applying the batch, so Spark replays it on restart.
    """
    landing_path = str(tmp_path / "landing")
    checkpoint_path = str(tmp_path / "progress")

    def deliver(job, records, replay=False):
        make_dataframe(spark, job.landed_table, records).write.parquet(
            landing_path, "append"
        )
        if replay:
            original_apply = job.apply

            def apply_then_fail(batch_df):
                original_apply(batch_df)
                raise ConnectionError("lost before progress was saved")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost"
            ):
                patch.setattr(job, "apply", apply_then_fail)
                job.catch_up(landing_path, checkpoint_path)
        job.catch_up(landing_path, checkpoint_path)

    return deliver


def test_late_record_does_not_overwrite_newer_record_with_unchanged_payload(
    warehouse, deliver
):
    job = StagingStream(
        populate_warehouse(
            warehouse, {STAGING: [make_staging_row("T", "vendas", id=1, v="same")]}
        )
    )
    deliver(job, [make_feed_record("T", "vendas", 3, id=1, v="same")], replay=True)
    deliver(job, [make_feed_record("T", "vendas", 2, id=1, v="undone edit")])
    assert values(warehouse.read(STAGING), "payload", "run_id", "sincronizado_em") == [
        ('{"id": 1, "v": "same"}', 3, EARLIER)
    ]


def test_feed_is_buffered_until_complete_and_committed_once(warehouse, deliver):
    job = PageStream(warehouse, rules=PaginationConfig(page_size=2))
    first_attempt = page("T", "vendas", [], http_status=503)
    remaining_pages = [
        page("T", "vendas", [{"id": 1}, {"id": 2}], attempt=2),
        page("T", "vendas", [{"id": 1, "v": "last"}], page_no=2),
    ]
    deliver(
        job,
        [*remaining_pages, page("T", "centros_custo", [{"id": 1}], http_status=404)],
    )
    assert warehouse.read(STAGING).isEmpty()
    assert warehouse.read(PENDING_PAGES).count() == 2

    deliver(job, [first_attempt, *remaining_pages], replay=True)
    assert values(warehouse.read(STAGING), "payload") == [
        ('{"id":1,"v":"last"}',),
        ('{"id":2}',),
    ]
    assert values(warehouse.read(CLOSED_FEEDS)) == [
        ("T", 1, "centros_custo", "error", 0, 0, 0),
        ("T", 1, "vendas", "success", 2, 3, 2),
    ]
    assert warehouse.read(PENDING_PAGES).isEmpty()


def test_tenant_mart_is_unchanged_until_malformed_record_is_corrected(
    warehouse, deliver
):
    existing_rows = [
        {"empresa_id": tenant_id, "parcela_id": "old"}
        for tenant_id in ("T", "untouched")
    ]
    job = MartStream(populate_warehouse(warehouse, {INSTALLMENTS: existing_rows}))
    deliver(job, [make_feed_record("T", "contas_pagar", 1, id="new", total="five")])
    assert values(warehouse.read(INSTALLMENTS), "parcela_id") == [("old",), ("old",)]
    assert warehouse.read(tables.PAYLOAD_REJECTS).count() == 1

    deliver(job, [make_feed_record("T", "contas_pagar", 2, id="new", total=5)])
    assert values(warehouse.read(INSTALLMENTS), "empresa_id", "parcela_id") == [
        ("T", "new"),
        ("untouched", "old"),
    ]
    assert warehouse.read(tables.PAYLOAD_REJECTS).isEmpty()


def test_correction_updates_cash_flow_and_removes_stale_rows(warehouse, deliver):
    job = CashFlowStream(warehouse)
    receivable = {"total": 100, "data_vencimento": "2024-03-01"}
    deliver(
        job,
        [
            make_feed_record("T", "contas_receber", 1, pos, id=pos, **receivable)
            for pos in (1, 2)
        ],
    )
    assert values(warehouse.read(CASH_FLOW)) == [
        ("T", date(2024, 3, 1), 0, 0, 200, 0, 2)
    ]

    corrections = [
        make_feed_record(
            "T",
            "contas_receber",
            2,
            1,
            id=1,
            pago=101,
            data_alteracao="2024-03-05",
            **receivable,
        ),
        make_feed_record("T", "contas_receber", 2, 2, id=2, total="malformed"),
    ]
    deliver(job, corrections, replay=True)
    assert values(warehouse.read(CASH_FLOW)) == [
        ("T", date(2024, 3, 5), 101, 0, 0, 0, 1)
    ]


def test_late_log_entry_is_counted_once(warehouse, deliver):
    job = HealthStream(warehouse)
    entry = {"endpoint": "vendas", "status": "success", "iniciado_em": EARLIER}
    deliver(job, [entry, entry | {"iniciado_em": NOW}])
    deliver(job, [entry | {"status": "error"}], replay=True)
    assert values(
        warehouse.read(tables.SYNC_HEALTH), "hour_start", "runs", "error_rate"
    ) == [
        (EARLIER, 2, 0.5),
        (NOW, 1, 0.0),
    ]


def test_page_batch_recovers_between_table_writes_without_affecting_other_runs(
    spark, warehouse
):
    job = PageStream(warehouse, rules=PaginationConfig(page_size=1))
    job.apply(
        make_dataframe(
            spark,
            tables.API_PAGES,
            (page("T", "vendas", [{"id": n}], run_id=n) for n in (1, 2)),
        )
    )
    last_page_df = make_dataframe(
        spark, tables.API_PAGES, [page("T", "vendas", [], run_id=2, page_no=2)]
    )
    pending_files = set(warehouse.read(PENDING_PAGES).inputFiles())

    assert run_with_interruptions(lambda: job.apply(last_page_df)) == [
        STAGING,
        CLOSED_FEEDS,
        PENDING_PAGES,
    ]
    assert values(warehouse.read(STAGING), "id_externo") == [("2",)]
    assert values(warehouse.read(CLOSED_FEEDS)) == [
        ("T", 2, "vendas", "success", 2, 1, 1)
    ]
    assert values(warehouse.read(PENDING_PAGES), "run_id") == [(1,)]
    assert set(warehouse.read(PENDING_PAGES).inputFiles()) < pending_files


def test_cash_flow_batch_recovers_between_table_writes(spark, warehouse):
    job = CashFlowStream(warehouse)
    for run_id in (1, 2):
        record = make_feed_record(
            "T",
            "contas_pagar",
            run_id,
            id=1,
            total=7,
            data_vencimento=f"2024-03-0{run_id}",
        )
        apply_batch = partial(
            job.apply, make_dataframe(spark, tables.FEED_RECORDS, [record])
        )
        assert run_with_interruptions(apply_batch) == [tables.CASH_ENTRIES, CASH_FLOW]
        assert values(warehouse.read(CASH_FLOW)) == [
            ("T", date(2024, 3, run_id), 0, 0, 0, 7, 1)
        ]
    assert get_written_partitions(apply_batch, warehouse) == {}


@pytest.mark.parametrize(
    ("broadcast", "stored_rows_moved"), [(True, 3), (False, 12_003)]
)
def test_batch_shuffles_each_staged_row_at_most_once(
    spark, tmp_path, monkeypatch, broadcast, stored_rows_moved
):
    monkeypatch.setattr(KeySet, "is_broadcast", broadcast)
    warehouse = Warehouse(spark, tmp_path, buckets=1)
    tenant_df = make_dataframe(
        spark, STAGING, [make_staging_row("T", "vendas", id=key, v=1) for key in "abc"]
    )
    idle_tenant_df = spark.range(12_000).selectExpr(
        "'idle' empresa_id",
        "'vendas' endpoint",
        "id id_externo",
        "to_json(struct(id)) payload",
    )
    warehouse.replace(STAGING, tenant_df.union(STAGING.conform(idle_tenant_df)))
    idle_rows_before = values(warehouse.read(STAGING, "idle"))
    updates = [("a", 1.0), ("b", 2), ("d", 1)]
    records = [
        make_feed_record("T", "vendas", 7, pos, id=key, v=v)
        for pos, (key, v) in enumerate(updates)
    ]
    batch_df = make_dataframe(spark, tables.FEED_RECORDS, records)

    job = StagingStream(warehouse, lambda: NOW)
    assert count_write_shuffle_rows(
        lambda: job.apply(batch_df)
    ) == stored_rows_moved + len(updates)
    assert values(
        warehouse.read(STAGING, "T"), "payload", "pos", "sincronizado_em"
    ) == [
        ('{"id": "a", "v": 1}', 0, EARLIER),
        ('{"id": "b", "v": 2}', 1, NOW),
        ('{"id": "c", "v": 1}', None, EARLIER),
        ('{"id": "d", "v": 1}', 2, NOW),
    ]
    assert values(warehouse.read(STAGING, "idle")) == idle_rows_before
