"""Table definitions for the data model: schemas, keys and partitioning.

Table names, column names and enum values are in Portuguese to match the source feeds and the
downstream BI tools. See the README for a glossary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.feeds import INSTALLMENT_FEED, FEEDS
from ledgerspark.functions.documents import get_or_compute_hash

TENANT = "empresa_id"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

RECORD_KEY = (TENANT, "endpoint", "id_externo")
FEED_KEY = (TENANT, "run_id", "endpoint")
SCAN_KEY = (*FEED_KEY, "scan_no")
PAGE_KEY = (*SCAN_KEY, "page_no")

# A record's position in its feed. The version with the highest position is the latest.
POSITION = ("run_id", "scan_no", "page_no", "pos")


class SubpartitionSpec(NamedTuple):
    """A low-cardinality SQL expression over one column, used to subpartition each bucket."""

    column: str
    sql: str


OTHER_ENDPOINTS = "other"
ENDPOINT_SUBPARTITIONS = SubpartitionSpec(
    "endpoint",
    f"IF(endpoint IN {(*FEEDS, INSTALLMENT_FEED)}, endpoint, '{OTHER_ENDPOINTS}')",
)
# A live run's ID is its start time in microseconds. Subpartitions are reused after about 5 years.
RUN_WEEK_SUBPARTITIONS = SubpartitionSpec(
    "run_id", "nvl(string(pmod(run_id DIV 604800000000, 256)), 'imported')"
)
RUN_HASH_SUBPARTITIONS = SubpartitionSpec(
    "run_id", "pmod(xxhash64(bigint(run_id)), 16)"
)


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, key and storage layout of a table.

    The warehouse partitions rows by the hash of ``bucket_by`` and subpartitions them by
    ``sections``, if set. ``sort_by`` sets the sort order within each file, which defaults to the
    key. ``filled_in`` returns expressions for the columns that are populated on every write.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    bucket_by: str = TENANT
    sort_by: tuple[str, ...] = ()
    sections: SubpartitionSpec | None = None
    filled_in: Callable[[], dict[str, Column]] = dict

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def of_tenant(self, df: DataFrame, tenant_id: str | None) -> DataFrame:
        """Filter ``df`` by tenant, unless no tenant is given or the table has no tenant column."""
        tenant_column = TENANT if TENANT in self.columns else "id"
        if tenant_id is None or tenant_column not in self.columns:
            return df
        return df.where(F.col(tenant_column) == tenant_id)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to this table's schema, filling missing columns with null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


REGISTRY = Table(
    "clientes",
    {
        "id": "string",
        "nome": "string",
        "cnpj": "string",
        "email_contato": "string",
        "ativo": "boolean",
        "client_id": "string",
        "client_secret_enc": "binary",
        "refresh_token_enc": "binary",
        "access_token_enc": "binary",
        "access_token_expira": "timestamp",
        "sync_ativo": "boolean",
        "sync_frequencia_min": "int",
        "ultimo_sync_em": "timestamp",
        "criado_em": "timestamp",
        "atualizado_em": "timestamp",
    },
    key=("id",),
    bucket_by="id",
)

TENANT_REQUESTS = Table(
    "tenant_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "acao": "string",
        TENANT: "string",
        "nome": "string",
        "cnpj": "string",
        "email_contato": "string",
        "sync_ativo": "boolean",
        "sync_frequencia_min": "int",
    },
    key=("request_id",),
    bucket_by="request_id",
)

REQUEST_OUTCOMES = Table(
    "request_outcomes",
    {
        "request_id": "bigint",
        "acao": "string",
        TENANT: "string",
        "outcome": "string",
        "applied_at": "timestamp",
    },
    key=("request_id",),
    bucket_by="request_id",
)

TOKEN_GRANTS = Table(
    "token_grants",
    {
        "grant_id": "bigint",
        TENANT: "string",
        "granted_at": "timestamp",
        "access_token": "string",
        "refresh_token": "string",
        "expires_in": "int",
    },
    key=("grant_id",),
)

TENANT_TOKENS = Table(
    "tenant_tokens",
    {TENANT: "string", "access_token_enc": "binary", "refresh_token_enc": "binary"},
    key=(TENANT,),
)

# Token service responses, retained from receipt until their tokens are stored.
PENDING_GRANTS = Table(
    "pending_grants",
    {
        **TENANT_TOKENS.columns,
        "grant_id": "bigint",
        "granted_at": "timestamp",
        "expires_in": "int",
        "answer": "string",
    },
    key=(TENANT,),
)

API_EXCHANGES = Table(
    "api_exchanges",
    {
        "exchange_id": "bigint",
        "sent_token": "string",
        "path": "string",
        "query": "string",
        "attempt": "int",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
        "erro": "string",
    },
    key=("exchange_id",),
    bucket_by="exchange_id",
)

RUN_LOG = Table(
    "sync_control",
    {
        "id": "bigint",
        TENANT: "string",
        "endpoint": "string",
        "iniciado_em": "timestamp",
        "finalizado_em": "timestamp",
        "status": "string",
        "registros": "int",
        "mensagem_erro": "string",
        "run_id": "bigint",
    },
    key=("id",),
    sort_by=(TENANT, "iniciado_em"),
    sections=RUN_WEEK_SUBPARTITIONS,
)

API_PAGES = Table(
    "api_pages",
    {
        TENANT: "string",
        "endpoint": "string",
        "run_id": "bigint",
        "scan_no": "int",
        "page_no": "int",
        "attempt": "int",
        "evento_id": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
        "erro": "string",
    },
    key=(*PAGE_KEY, "attempt"),
)

FEED_RECORDS = Table(
    "feed_records",
    {
        TENANT: "string",
        "endpoint": "string",
        "run_id": "bigint",
        "scan_no": "int",
        "page_no": "int",
        "pos": "int",
        "landed_at": "timestamp",
        "payload": "string",
    },
    key=(*PAGE_KEY, "pos"),
)

STAGING = Table(
    "raw_eventos",
    {
        TENANT: "string",
        "endpoint": "string",
        "id_externo": "string",
        "payload": "string",
        "hash_payload": "string",
        "sincronizado_em": "timestamp",
        "run_id": "bigint",
        "scan_no": "int",
        "page_no": "int",
        "pos": "int",
    },
    key=RECORD_KEY,
    sections=ENDPOINT_SUBPARTITIONS,
    filled_in=lambda: {"hash_payload": get_or_compute_hash()},
)

PAYLOAD_REJECTS = Table(
    "payload_rejects",
    {
        TENANT: "string",
        "endpoint": "string",
        "id_externo": "string",
        "field_name": "string",
        "reason": "string",
        "raw_value": "string",
    },
    key=(*RECORD_KEY, "field_name"),
)

CATEGORIES = Table(
    "dim_categoria",
    {
        TENANT: "string",
        "categoria_id": "string",
        "nome": "string",
        "tipo": "string",
        "ativo": "boolean",
        "categoria_pai_id": "string",
        "considera_custo_dre": "boolean",
    },
    key=(TENANT, "categoria_id"),
)

COST_CENTERS = Table(
    "dim_centro_custo",
    {TENANT: "string", "centro_id": "string", "nome": "string", "ativo": "boolean"},
    key=(TENANT, "centro_id"),
)

ACCOUNTS = Table(
    "dim_conta_financeira",
    {
        TENANT: "string",
        "conta_id": "string",
        "nome": "string",
        "tipo": "string",
        "saldo_inicial": MONEY,
        "ativo": "boolean",
    },
    key=(TENANT, "conta_id"),
)

INSTALLMENTS = Table(
    "fato_parcela",
    {
        TENANT: "string",
        "parcela_id": "string",
        "evento_id": "string",
        "tipo": "string",
        "numero": "int",
        "data_vencimento": "date",
        "data_pagamento": "date",
        "valor_previsto": MONEY,
        "valor_pago": MONEY,
        "status": "string",
        "categoria_id": "string",
        "centro_custo_id": "string",
        "conta_id": "string",
        "pessoa_nome": "string",
        "descricao": "string",
    },
    key=(TENANT, "parcela_id"),
)

INSTALLMENT_ISSUES = Table(
    "installment_issues",
    {TENANT: "string", "parcela_id": "string", "data_emissao": "date"},
    key=INSTALLMENTS.key,
)

SALES = Table(
    "fato_venda",
    {
        TENANT: "string",
        "venda_id": "string",
        "numero": "string",
        "data_venda": "date",
        "cliente_nome": "string",
        "valor_total": MONEY,
        "valor_desconto": MONEY,
        "status": "string",
        "cliente_id": "string",
        "valor_pago": MONEY,
        "valor_aberto": MONEY,
        "data_vencimento": "date",
        "data_competencia": "date",
        "categoria_principal": "string",
        "descricao": "string",
    },
    key=(TENANT, "venda_id"),
)

MART_TABLES = (CATEGORIES, COST_CENTERS, ACCOUNTS, INSTALLMENTS, SALES)

# Fingerprint of the staged records used in the last build, per tenant and mart table.
MART_SOURCES = Table(
    "mart_sources",
    {TENANT: "string", "table_name": "string", "fingerprint": "bigint"},
    key=(TENANT, "table_name"),
)

# Tables in which every row should reference a registered tenant.
TENANT_TABLES = (RUN_LOG, STAGING, *MART_TABLES)

PENDING_PAGES = Table(
    "pending_pages",
    {**API_PAGES.columns, "records": "int", "identified": "int"},
    key=API_PAGES.key,
    sections=RUN_HASH_SUBPARTITIONS,
)

CLOSED_FEEDS = Table(
    "closed_feeds",
    {
        TENANT: "string",
        "run_id": "bigint",
        "endpoint": "string",
        "status": "string",
        "pages_read": "bigint",
        "registros": "bigint",
        "distinct_ids": "bigint",
    },
    key=FEED_KEY,
    sections=RUN_WEEK_SUBPARTITIONS,
)

CASH_ENTRIES = Table(
    "cash_entries",
    {
        TENANT: "string",
        "endpoint": "string",
        "id_externo": "string",
        "run_id": "bigint",
        "scan_no": "int",
        "page_no": "int",
        "pos": "int",
        "well_formed": "boolean",
        "tipo": "string",
        "data_vencimento": "date",
        "data_pagamento": "date",
        "valor_previsto": MONEY,
        "valor_pago": MONEY,
    },
    key=RECORD_KEY,
)

CASH_FLOW = Table(
    "cash_flow",
    {
        TENANT: "string",
        "data_ref": "date",
        "entrada_realizada": MONEY_TOTAL,
        "saida_realizada": MONEY_TOTAL,
        "entrada_prevista": MONEY_TOTAL,
        "saida_prevista": MONEY_TOTAL,
        "qtd_parcelas": "bigint",
    },
    key=(TENANT, "data_ref"),
)

SYNC_HEALTH = Table(
    "sync_health",
    {
        "endpoint": "string",
        "hour_start": "timestamp",
        "runs": "bigint",
        "errors": "bigint",
        "unfinished": "bigint",
        "error_rate": "double",
        "registros": "bigint",
        "slowest_micros": "bigint",
    },
    key=("hour_start", "endpoint"),
    bucket_by="endpoint",
)

# Tables derived from tenant data. Purging a tenant must also delete its rows from these.
DERIVED_TENANT_TABLES = (
    PAYLOAD_REJECTS,
    MART_SOURCES,
    TENANT_TOKENS,
    PENDING_GRANTS,
    PENDING_PAGES,
    CLOSED_FEEDS,
    CASH_ENTRIES,
    CASH_FLOW,
)

WAREHOUSE_TABLES = (
    REGISTRY,
    REQUEST_OUTCOMES,
    SYNC_HEALTH,
    *TENANT_TABLES,
    *DERIVED_TENANT_TABLES,
)
