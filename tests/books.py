"""Test data builders and warehouse helpers for job tests."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import timedelta
from functools import partial
from pathlib import Path
from threading import Lock
from unittest.mock import patch

from ledgerspark.feeds import SCANS
from ledgerspark.queries.context import NOW
from ledgerspark.session import run_in_parallel
from ledgerspark.sources.warehouse import Partitions, Warehouse
from ledgerspark.tables import Table
from tests.helpers import make_dataframe, count_shuffled_rows, values

EARLIER = NOW - timedelta(days=1)
LATER = NOW + timedelta(days=1)


def tenant(tenant_id: str, **overrides) -> dict:
    """Build a registry row, with a dummy token, for a tenant that is due for a sync."""
    defaults = {"ativo": True, "sync_ativo": True, "sync_frequencia_min": 60}
    return {
        "id": tenant_id,
        "nome": tenant_id,
        "refresh_token_enc": b"opaque",
        **defaults,
        **overrides,
    }


def make_staging_row(tenant_id: str, endpoint: str, **payload) -> dict:
    key = {
        "empresa_id": tenant_id,
        "endpoint": endpoint,
        "id_externo": str(payload["id"]),
    }
    return key | {"payload": json.dumps(payload), "sincronizado_em": EARLIER}


def make_feed_record(
    tenant_id: str, endpoint: str, run_id: int, pos: int = 1, **payload
) -> dict:
    position = {"run_id": run_id, "scan_no": 1, "page_no": 1, "pos": pos}
    record = {"landed_at": NOW, "payload": json.dumps(payload)}
    return {"empresa_id": tenant_id, "endpoint": endpoint, **position, **record}


def page(tenant_id: str, endpoint: str, records: list, **overrides) -> dict:
    position = {"run_id": 1, "scan_no": 1, "page_no": 1, "attempt": 1}
    response = {
        "fetched_at": NOW,
        "http_status": 200,
        "body": json.dumps({"itens": records}),
    }
    return {
        "empresa_id": tenant_id,
        "endpoint": endpoint,
        **position,
        **response,
        **overrides,
    }


def run(tenant_id: str, run_id: int = 1, **records: list) -> list[dict]:
    """Build one page per scan of a run, empty unless records are passed for its endpoint."""
    return [
        page(
            tenant_id,
            s.endpoint,
            records.get(s.endpoint, []),
            scan_no=s.scan_no,
            run_id=run_id,
        )
        for s in SCANS
    ]


def populate_warehouse(
    warehouse: Warehouse, rows_by_table: dict[Table, list[dict]]
) -> Warehouse:
    spark = warehouse.spark
    writes = [
        partial(warehouse.replace, t, make_dataframe(spark, t, rows))
        for t, rows in rows_by_table.items()
    ]
    run_in_parallel(spark, writes)
    return warehouse


def snapshot_tables(
    warehouse: Warehouse, *tables: Table, tenant_id: str | None = None
) -> dict:
    return {table.name: values(warehouse.read(table, tenant_id)) for table in tables}


def get_written_partitions(
    job: Callable[[], object], warehouse: Warehouse
) -> dict[str, list[str]]:
    """Run a job and return the partitions it wrote, keyed by table name."""
    existing_dirs = set(Path(warehouse.root).glob("*/write=*/part=*"))
    job()
    written = {}
    for path in sorted(
        set(Path(warehouse.root).glob("*/write=*/part=*")) - existing_dirs
    ):
        written.setdefault(path.parts[-3], []).append(path.name.removeprefix("part="))
    return written


def count_write_shuffle_rows(job: Callable[[], object]) -> int:
    """Run a job and count the rows shuffled to compute the DataFrames it writes."""
    original_replace, counts = Partitions.replace, []

    def count_and_replace(partitions: Partitions, df) -> None:
        counts.append(count_shuffled_rows(df))
        original_replace(partitions, df)

    with patch.object(Partitions, "replace", count_and_replace):
        job()
    return sum(counts)


def run_with_interruptions(
    job: Callable[[], object], on_interrupt: Callable[[], None] = lambda: None
) -> list:
    """Rerun a job until it completes, injecting failures between table writes.

    Each attempt is interrupted before it writes a second previously unwritten table.
    Returns the tables in the order they were first written.
    """
    original_replace = Partitions.replace
    lock = Lock()
    written_tables = []

    def replace_or_interrupt(partitions: Partitions, df) -> None:
        with lock:
            if partitions.table not in written_tables:
                if len(written_tables) > num_written_before:
                    raise InterruptedError
                written_tables.append(partitions.table)
        original_replace(partitions, df)

    with patch.object(Partitions, "replace", replace_or_interrupt):
        while True:
            num_written_before = len(written_tables)
            try:
                job()
                return written_tables
            except InterruptedError:
                on_interrupt()
