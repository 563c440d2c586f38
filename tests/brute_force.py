"""Row-by-row reference implementation of pagination, staging and the mart in plain Python.

It shares no logic with the library and provides expected results for the Spark jobs that read JSON.
"""

from __future__ import annotations

import itertools
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from ledgerspark.feeds import FEEDS
from ledgerspark.queries.context import NOW
from ledgerspark.tables import MART_TABLES

ID_FIELDS = ("id", "uuid", "codigo")
FLAT_ID_FIELDS = (*ID_FIELDS, "identificador")
INSTALLMENT_TYPE_BY_ENDPOINT = {"contas_pagar": "PAGAR", "contas_receber": "RECEBER"}
INVALID_JSON = object()


class MalformedValueError(ValueError):
    pass


def load(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def parse_json(raw_json: str | None):
    try:
        return json.loads(raw_json, parse_float=Decimal)
    except (TypeError, ValueError):
        return INVALID_JSON


def content(value):
    """Convert a JSON value to a canonical, hashable form for equality comparison."""
    if isinstance(value, dict):
        return frozenset(
            (name, content(field_value)) for name, field_value in value.items()
        )
    if isinstance(value, list):
        return ("list", *map(content, value))
    if isinstance(value, bool):
        return ("flag", value)
    return Fraction(value) if isinstance(value, int | Decimal) else value


def text(value, *path) -> str | None:
    for segment in path:
        if segment == 0:
            value = value[0] if isinstance(value, list) and value else None
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Decimal):
        return f"{value:f}"
    return None if value is None else str(value)


def coalesce_text(record, *field_names) -> str | None:
    return next(
        (text(record, f) for f in field_names if text(record, f) is not None), None
    )


def _typed(pattern: str, convert):
    def parse_field(record, field_name, default=None):
        raw_value = (text(record, field_name) or "").strip(" ")
        if not raw_value:
            return default
        try:
            return convert(re.fullmatch(pattern, raw_value, re.ASCII | re.DOTALL)[1])
        except (TypeError, ValueError, KeyError) as error:
            raise MalformedValueError(field_name) from error

    return parse_field


def _check_range(value, low, high):
    if not low < value < high:
        raise ValueError(value)
    return value


_AMOUNT_LIMIT = Decimal("9999999999999999.995")
_BOOLEAN_LITERALS = dict.fromkeys("true t yes y on 1".split(), True)
_BOOLEAN_LITERALS |= dict.fromkeys("false f no n off 0".split(), False)

number = _typed(
    r"([-+]?(?:\d+\.?\d*|\.\d+))",
    lambda s: _check_range(Decimal(s), -_AMOUNT_LIMIT, _AMOUNT_LIMIT),
)
integer = _typed(r"([-+]?\d+)", lambda s: _check_range(int(s), -(2**31) - 1, 2**31))
day = _typed(r"(\d{4}-\d\d-\d\d)(?:[T ].*)?", date.fromisoformat)
flag = _typed(r"(.*)", lambda s: _BOOLEAN_LITERALS[s.lower()])


def amount(record, field_name) -> Decimal | None:
    unrounded = number(record, field_name)
    return (
        None
        if unrounded is None
        else unrounded.quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def records_of(body) -> list:
    if isinstance(body, dict):
        candidates = [
            body.get(name) for name in ("itens", "items", "data", "result", "content")
        ]
        body = next(
            (v for v in candidates + list(body.values()) if isinstance(v, list)), None
        )
    return body if isinstance(body, list) else []


@dataclass
class ReadResult:
    """The result of reading a scan or feed. ``records`` maps positions to records."""

    ok: bool = True
    requests: int = 0
    pages: int = 0
    records: dict = field(default_factory=dict)

    def ids(self, id_fields=ID_FIELDS) -> list[str]:
        record_ids = (
            coalesce_text(record, *id_fields) for record in self.records.values()
        )
        return [record_id for record_id in record_ids if record_id is not None]


class ApiRecording:
    """Replays recorded API attempts in the order a client would paginate and retry."""

    def __init__(self, folder: str) -> None:
        key_columns = (
            "empresa_id",
            "run_id",
            "endpoint",
            "scan_no",
            "page_no",
            "attempt",
        )
        self.tries = {
            tuple(row[k] for k in key_columns): row for row in load(folder, "api_pages")
        }
        self.runs = sorted({key[:2] for key in self.tries})

    def read_page(self, page_key: tuple, result: ReadResult) -> list | None:
        for attempt in (1, 2, 3):
            row = self.tries.get((*page_key, attempt))
            if row is None:
                return None
            result.requests += 1
            status = row["http_status"]
            if status is not None and status != 429 and status < 500:
                body = parse_json(row["body"])
                return (
                    None if status >= 400 or body is INVALID_JSON else records_of(body)
                )
        return None

    def read(self, tenant: str, run_id: int, endpoint: str, scans=None) -> ReadResult:
        result = ReadResult()
        for scan_no in scans or ((1, 2) if endpoint == "categorias" else (1,)):
            for page_no in itertools.count(1):
                records = self.read_page(
                    (tenant, run_id, endpoint, scan_no, page_no), result
                )
                if records is None:
                    result.ok = False
                    return result
                result.pages += 1
                result.records |= {
                    (run_id, scan_no, page_no, pos): r
                    for pos, r in enumerate(records, 1)
                }
                if len(records) < 100:
                    break
        return result

    def feeds(self) -> dict[tuple, ReadResult]:
        return {
            (*run, feed): self.read(*run, feed) for run in self.runs for feed in FEEDS
        }


@dataclass(frozen=True)
class RecordVersion:
    key: tuple
    position: tuple | None
    record: object
    payload: str | None = None
    written_at: object = NOW


def load_feed_versions(folder: str) -> list[RecordVersion]:
    """Load feed records that have an ID, deduplicated and sorted by feed position."""
    versions = {}
    for row in load(folder, "feed_records"):
        record = parse_json(row["payload"])
        feed = (row["empresa_id"], row["endpoint"])
        position = (row["run_id"], row["scan_no"], row["page_no"], row["pos"])
        if (record_id := coalesce_text(record, *ID_FIELDS)) is not None:
            versions[position, feed] = RecordVersion(
                (*feed, record_id), position, record, row["payload"]
            )
    return [versions[key] for key in sorted(versions)]


def get_latest_versions(versions) -> dict[tuple, RecordVersion]:
    return {v.key: v for v in sorted(versions, key=lambda version: version.position)}


def _get_uppercase_text(record, field_name, default=""):
    return (
        default
        if text(record, field_name) is None
        else text(record, field_name).upper()
    )


def category(r, *_):
    return {
        "nome": text(r, "nome"),
        "tipo": _get_uppercase_text(r, "tipo"),
        "categoria_pai_id": text(r, "categoria_pai"),
        "considera_custo_dre": flag(r, "considera_custo_dre", False),
    }


def cost_center(r, *_):
    return {"nome": text(r, "nome"), "ativo": flag(r, "ativo", True)}


def account(r, *_):
    return cost_center(r) | {
        "tipo": text(r, "tipo"),
        "saldo_inicial": amount(r, "saldo_inicial"),
    }


def installment(r, endpoint, record_id):
    paid = number(r, "pago")
    total = number(r, "total")
    is_settled = paid is not None and total is not None and 0 < paid >= total
    return {
        "evento_id": record_id,
        "tipo": INSTALLMENT_TYPE_BY_ENDPOINT[endpoint],
        "data_vencimento": day(r, "data_vencimento"),
        "data_pagamento": day(r, "data_alteracao") if is_settled else None,
        "valor_previsto": amount(r, "total"),
        "valor_pago": amount(r, "pago"),
        "status": coalesce_text(r, "status_traduzido", "status"),
        "categoria_id": text(r, "categorias", 0, "id"),
        "centro_custo_id": text(r, "centros_de_custo", 0, "id"),
        "pessoa_nome": text(r, "cliente", "nome"),
        "descricao": text(r, "descricao"),
    }


def _parse_sale_fields(r, date_field):
    return {
        "data_venda": day(r, date_field),
        "data_competencia": day(r, date_field),
        "valor_total": amount(r, "total"),
        "cliente_id": text(r, "cliente", "id"),
        "cliente_nome": text(r, "cliente", "nome"),
    }


def sale(r, *_):
    return _parse_sale_fields(r, "data") | {
        "numero": text(integer(r, "numero")),
        "status": text(r, "situacao", "nome"),
        "descricao": text(r, "tipo"),
    }


def accrual_sale(r, *_):
    return _parse_sale_fields(r, "data_competencia") | {
        "data_vencimento": day(r, "data_vencimento"),
        "valor_pago": amount(r, "pago"),
        "valor_aberto": amount(r, "nao_pago"),
        "status": coalesce_text(r, "status_traduzido", "status"),
        "categoria_principal": text(r, "categorias", 0, "nome"),
        "descricao": text(r, "descricao"),
    }


def flat_category(r, *_):
    return cost_center(r) | {"tipo": _get_uppercase_text(r, "tipo", None)}


def flat_account(r, *_):
    return cost_center(r) | {
        "tipo": text(r, "tipo"),
        "saldo_inicial": amount(r, "saldoInicial"),
    }


def flat_installment(r, *_):
    if text(r, "_evento_id") is None:
        raise MalformedValueError("_evento_id")
    return {
        "evento_id": text(r, "_evento_id"),
        "tipo": INSTALLMENT_TYPE_BY_ENDPOINT.get(
            text(r, "_evento_tipo"), _get_uppercase_text(r, "tipo")
        ),
        "numero": integer(r, "numero"),
        "data_vencimento": day(r, "dataVencimento"),
        "data_pagamento": day(r, "dataPagamento"),
        "valor_previsto": amount(r, "valor"),
        "valor_pago": amount(r, "valorPago"),
        "status": _get_uppercase_text(r, "status"),
        "categoria_id": text(r, "categoriaId"),
        "centro_custo_id": text(r, "centroCustoId"),
        "conta_id": text(r, "contaFinanceiraId"),
        "pessoa_nome": text(r, "pessoaNome"),
        "descricao": text(r, "descricao"),
    }


def flat_sale(r, *_):
    return {
        "numero": text(r, "numero"),
        "data_venda": day(r, "dataVenda"),
        "cliente_nome": text(r, "clienteNome"),
        "valor_total": amount(r, "valorTotal"),
        "valor_desconto": amount(r, "valorDesconto"),
        "status": _get_uppercase_text(r, "status"),
    }


TARGET_TABLE_BY_ENDPOINT = {
    "categorias": "dim_categoria",
    "centros_custo": "dim_centro_custo",
    "contas_financeiras": "dim_conta_financeira",
    "contas_pagar": "fato_parcela",
    "contas_receber": "fato_parcela",
    "vendas": "fato_venda",
    "parcelas": "fato_parcela",
}
FULL_MAPPERS = dict(
    zip(FEEDS, (category, cost_center, account, installment, installment, sale))
)
INCREMENTAL_MAPPERS = FULL_MAPPERS | {"vendas": accrual_sale}
FLAT_MAPPERS = {
    "categorias": flat_category,
    "centros_custo": cost_center,
    "contas_financeiras": flat_account,
    "parcelas": flat_installment,
    "vendas": flat_sale,
}


class ReferenceWarehouse:
    """An in-memory model of an export's registry, staging and mart, updated in place."""

    def __init__(self, folder: str) -> None:
        self.recording = ApiRecording(folder)
        self.registry = {row["id"]: row for row in load(folder, "clientes")}
        self.mart = {
            table.name: {
                tuple(row[k] for k in table.key): row
                for row in load(folder, table.name)
            }
            for table in MART_TABLES
        }
        self.staging = {}
        for row in load(folder, "raw_eventos"):
            key = (row["empresa_id"], row["endpoint"], row["id_externo"])
            payload = row["payload"]
            self.staging[key] = RecordVersion(
                key, None, parse_json(payload), payload, row["sincronizado_em"]
            )
        self.feed_outcomes = defaultdict(Counter)
        self.mart_status = {}

    def due(self) -> set[str]:
        def is_sync_due(row):
            interval = timedelta(minutes=row["sync_frequencia_min"])
            return (
                row["ultimo_sync_em"] is None or row["ultimo_sync_em"] < NOW - interval
            )

        return {
            tenant
            for tenant, row in self.registry.items()
            if row["ativo"]
            and row["sync_ativo"]
            and row["refresh_token_enc"] is not None
            if is_sync_due(row)
        }

    def merge(self, versions) -> None:
        for key, version in get_latest_versions(versions).items():
            if key not in self.staging or content(self.staging[key].record) != content(
                version.record
            ):
                self.staging[key] = version

    def stage_feeds(self, tenants, id_fields=ID_FIELDS) -> None:
        versions = []
        for (tenant, _, feed), result in self.recording.feeds().items():
            if tenant in tenants:
                self.feed_outcomes[tenant][result.ok] += 1
                versions += [
                    RecordVersion(
                        (tenant, feed, coalesce_text(record, *id_fields)),
                        position,
                        record,
                    )
                    for position, record in result.records.items()
                    if result.ok and coalesce_text(record, *id_fields) is not None
                ]
        self.merge(versions)

    def children(self) -> list[RecordVersion]:
        versions = []
        for page_key in {
            key[:5] for key in self.recording.tries if key[2::2] == ("parcelas", 1)
        }:
            (tenant, run_id, _, scan_no, _), result = page_key, ReadResult()
            for pos, child in enumerate(
                self.recording.read_page(page_key, result) or [], 1
            ):
                parent_id = self.recording.tries[(*page_key, result.requests)][
                    "evento_id"
                ]
                parent_feeds = [
                    feed
                    for feed in INSTALLMENT_TYPE_BY_ENDPOINT
                    if (tenant, feed, parent_id) in self.staging
                ]
                if (
                    parent_feeds
                    and (child_id := coalesce_text(child, *FLAT_ID_FIELDS)) is not None
                ):
                    enriched = child | {
                        "_evento_id": parent_id,
                        "_evento_tipo": parent_feeds[-1],
                    }
                    versions.append(
                        RecordVersion(
                            (tenant, "parcelas", child_id),
                            (run_id, scan_no, 1, pos),
                            enriched,
                        )
                    )
        return versions

    def refresh(self, tenants, mappers=FULL_MAPPERS) -> None:
        updates, failed_tenants = defaultdict(dict), set()
        for (tenant, feed, record_id), version in self.staging.items():
            if tenant in tenants and feed in mappers:
                rows = updates[TARGET_TABLE_BY_ENDPOINT[feed]]
                if (tenant, record_id) in rows:
                    failed_tenants.add(tenant)
                try:
                    rows[tenant, record_id] = mappers[feed](
                        version.record, feed, record_id
                    )
                except MalformedValueError:
                    failed_tenants.add(tenant)
        valid_tenants = set(tenants) - failed_tenants
        self.mart_status |= {
            t: "success" if t in valid_tenants else "error" for t in tenants
        }
        for table in MART_TABLES:
            existing = self.mart[table.name]
            if mappers is FULL_MAPPERS and table.name.startswith("fato"):
                existing = {
                    key: row
                    for key, row in existing.items()
                    if key[0] not in valid_tenants
                }
            defaults = {
                column: True if column == "ativo" else None for column in table.columns
            }
            self.mart[table.name] = existing | {
                key: existing.get(key, defaults) | dict(zip(table.key, key)) | mapped
                for key, mapped in updates[table.name].items()
                if key[0] in valid_tenants
            }

    def sync(self, tenants) -> None:
        self.stage_feeds(tenants)
        self.refresh(tenants)
        for tenant in tenants:
            if self.mart_status[tenant] == "success":
                self.registry[tenant]["ultimo_sync_em"] = NOW

    def figures(self, tenants, columns) -> list[dict]:
        """Return the requested counts, sums and statuses per tenant. Counts default to 0."""
        metrics = defaultdict(lambda: defaultdict(int))
        count_columns = (
            "qtd_categorias",
            "qtd_centros",
            "qtd_contas",
            "qtd_parcelas",
            "qtd_vendas",
        )
        sum_columns = {
            "fato_parcela": ("valor_previsto", "valor_pago"),
            "fato_venda": ("valor_total",),
        }
        for count_column, (table_name, rows) in zip(count_columns, self.mart.items()):
            for (tenant, _), row in rows.items():
                metrics[tenant][count_column] += 1
                for column in sum_columns.get(table_name, ()):
                    metrics[tenant][column] += row[column] or 0
        for (tenant, feed, _), version in self.staging.items():
            metrics[tenant]["staged_rows"] += 1
            metrics[tenant]["staged_children"] += feed == "parcelas"
            metrics[tenant]["staged_written"] += version.position is not None
            metrics[tenant]["staged_now"] += version.written_at == NOW
        for tenant in tenants:
            metrics[tenant].update(
                empresa_id=tenant,
                mart=self.mart_status.get(tenant, "untouched"),
                feeds_ok=self.feed_outcomes[tenant][True],
                feeds_failed=self.feed_outcomes[tenant][False],
                ultimo_sync_em=self.registry.get(tenant, {}).get("ultimo_sync_em"),
            )
        return [
            {column: metrics[tenant][column] for column in columns}
            for tenant in tenants
        ]
