"""Generate a small export of edge-case rows. All data is synthetic, including the tokens
and the deliberately corrupted JSON.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ledgerspark import tables
from ledgerspark.feeds import FEEDS, SCANS
from ledgerspark.queries.context import NOW, TODAY
from tests.helpers import make_arrow_table

REGISTERED_TENANTS = ["big", "", "Zé", "zé", "t/4 ='x'", "t5", "t6", "t7", "t8", "idle"]
TENANTS_WITH_DATA = ["big"] * 4 + REGISTERED_TENANTS[1:-1] + ["orphan"]
TENANTS_WITH_MALFORMED_DATA = {"t5", "orphan"}

TEXTS = [
    None,
    "",
    " ",
    "Acme Ltda",
    "ACME  LTDA ",
    "Águia S.A.",
    "A\u0301guia SA",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines\r",
    "# not a comment",
    "\ufeffmarked\ttab",
    "\U0001f600 ￥",
    "looks like 1e5, 2.50]",
    '""',
    "null",
]
TAX_IDS = [None, None, "", "1", "2", "3", "01.000/1", "4", "5", "6", "7"]
STATUSES = [
    None,
    "",
    "ABERTA",
    "ABERTA",
    "PARCIAL",
    "PAGA",
    "PAGA ",
    "Paga",
    "CANCELADA",
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-12.50",
    "100",
    "100",
    "250.75",
    "1234567.89",
    "999999999999999.99",
]
DAY_OFFSETS = [
    None,
    0,
    1,
    -1,
    -30,
    -31,
    -60,
    -61,
    -90,
    -91,
    30,
    31,
    90,
    91,
    -200,
    -400,
    5,
    -150,
]

# JSON literals for each data type, as (well-formed, malformed) lists.
AMOUNT_LITERALS = (
    [
        "null",
        '""',
        "0",
        "100",
        "100.00",
        "1e2",
        '"100"',
        '" 7.5 "',
        '"1.005"',
        "-1.005",
        "10.004",
    ]
    + ["10.001", "1234567890123456.78", '".5"', '"+3."', "2.5E7", "0.001"]
    + ["1.23456789012345678e15", "7." + "0" * 40 + "1"],
    ['"abc"', '"1.234,50"', '"1e2"', "true", '"9999999999999999.995"', '"NaN"', '"1 0"']
    + ['"1.5E3"'],
)
DATE_LITERALS = (
    ["null", '""', '"2024-03-31"', '"2024-03-30T23:30:00-03:00"', '" 2023-12-31 10:00"']
    + ['"2024-02-29"', '"2021-04-01"', '"2021-03-31"', '"2026-03-31"', '"2026-04-01"'],
    [
        '"2024"',
        '"31/03/2024"',
        '"2023-02-29"',
        '"2024-3-1"',
        '"2024-03-31Z"',
        "20240331",
    ],
)
BOOLEAN_LITERALS = (
    ["null", '""', "true", "false", "0", "1", '"ON"', '" No "', '"t"', '"off"'],
    ['"talvez"', "2"],
)
INTEGER_LITERALS = (
    ["null", '""', "7", '"00042"', '"-3"', '" +5 "', "2147483647"],
    ['"12.0"', '"A-7"', "2147483648"],
)


class _DataGenerator(random.Random):
    def moment(self, hours: int = 48):
        return NOW - timedelta(
            minutes=30 * self.randrange(2 * hours), microseconds=self.randrange(2)
        )

    def day(self):
        offset = self.choice(DAY_OFFSETS)
        return None if offset is None else TODAY + timedelta(days=offset)

    def small_id(self, count: int = 12) -> str | None:
        return self.choice([None, "", *map(str, range(count))])

    def keyed(self, count: int, num_ids: int) -> list[tuple[str, str]]:
        keys = (
            (self.choice(TENANTS_WITH_DATA), self.small_id(num_ids) or "")
            for _ in range(count)
        )
        return list(dict.fromkeys(keys))

    def with_repeats(self, records: list[dict]) -> list[dict]:
        records = records + self.sample(records, len(records) // 10)
        return self.sample(records, len(records))

    def payload(self, tenant: str, endpoint: str, record_id: str | None) -> str:
        """Generate one of two versions of the record, with randomized JSON formatting."""
        content_gen = _DataGenerator(
            f"{tenant} {endpoint} {record_id} {self.randrange(2)}"
        )
        fields = content_gen.members(endpoint, tenant in TENANTS_WITH_MALFORMED_DATA)
        if record_id is not None:
            id_field = content_gen.choice(
                ["id"] * 5 + ["uuid", "codigo", "identificador"]
            )
            as_number = record_id.isdigit() and content_gen.random() < 0.5
            fields = {
                "id": "null",
                id_field: record_id if as_number else json.dumps(record_id),
                **fields,
            }
        fields["peso"] = self.choice(["1500", "1500.0", "1.5e3", "15E+2", "150000e-2"])
        fields["nota"] = self.choice(['"é/"', '"\\u00e9\\/"'])
        fields["chave"] = (
            "3524031234567800019555001000000001100000001" + content_gen.choice("56")
        )
        entries = [
            f'"{name}"{self.choice([":", " : "])}{value}'
            for name, value in fields.items()
        ]
        entries += ['"repetido": 1'] * self.choice([1, 2])
        return (
            "{"
            + self.choice([",", ",\n "]).join(self.sample(entries, len(entries)))
            + "}"
        )

    def members(self, endpoint: str, allow_malformed: bool) -> dict[str, str]:
        def literal_fields(literals, *names):
            pools = (literals[allow_malformed and self.random() < 0.2] for _ in names)
            return {name: self.choice(pool) for name, pool in zip(names, pools)}

        def encoded_fields(choices, *names):
            return {
                name: json.dumps(self.choice(choices), ensure_ascii=False)
                for name in names
            }

        refs = [
            [],
            None,
            "x",
            {"id": 1},
            [{"id": self.small_id(), "nome": "First"}, {"id": 99}],
        ]
        fields = {
            **encoded_fields(TEXTS, "nome", "descricao", "clienteNome", "pessoaNome"),
            **encoded_fields([None, "", "receita", "DESPESA ", "pagar"], "tipo"),
            **encoded_fields(STATUSES, "status", "status_traduzido"),
            **encoded_fields(
                [None, 3, "4", ""], "categoria_pai", "categoriaId", "contaFinanceiraId"
            ),
            **encoded_fields(
                [None, "x", {"id": 5, "nome": self.choice(TEXTS)}],
                "cliente",
                "situacao",
            ),
            **encoded_fields(refs, "categorias", "centros_de_custo"),
            **literal_fields(BOOLEAN_LITERALS, "ativo", "considera_custo_dre"),
            **literal_fields(INTEGER_LITERALS, "numero"),
            **literal_fields(
                AMOUNT_LITERALS,
                "total",
                "pago",
                "nao_pago",
                "saldo_inicial",
                "saldoInicial",
            ),
            **literal_fields(
                AMOUNT_LITERALS, "valor", "valorPago", "valorTotal", "valorDesconto"
            ),
            **literal_fields(
                DATE_LITERALS,
                "data",
                "data_vencimento",
                "data_competencia",
                "data_alteracao",
            ),
            **literal_fields(
                DATE_LITERALS, "dataVenda", "dataVencimento", "dataPagamento"
            ),
        }
        fields = {name: value for name, value in fields.items() if self.random() < 0.9}
        if endpoint == "parcelas":
            fields |= encoded_fields(
                [None if allow_malformed else "1", "2"], "_evento_id"
            )
            fields |= encoded_fields(
                [None, "contas_pagar", "contas_receber"], "_evento_tipo"
            )
        return fields

    def record_id(self, tenant: str, endpoint: str) -> str | None:
        """Generate an ID. Payable and receivable IDs collide only for malformed-data tenants."""
        base_id = self.small_id(8)
        if (
            base_id is not None
            and endpoint == "contas_pagar"
            and tenant not in TENANTS_WITH_MALFORMED_DATA
        ):
            return f"p{base_id}"
        return base_id

    def record(self, tenant: str, endpoint: str) -> str:
        if self.random() < 0.05:
            return self.choice(["null", "5", '"id"', '[{"id": 1}]'])
        return self.payload(tenant, endpoint, self.record_id(tenant, endpoint))

    def body(self, tenant: str, endpoint: str, count: int) -> str:
        json_array = (
            "[" + ", ".join(self.record(tenant, endpoint) for _ in range(count)) + "]"
        )
        envelopes = [
            "%s",
            '{"data": [{"id": "decoy"}], "itens": %s}',
            '{"itens": "none", "Items": 1e1, "content": %s}',
            '{"n": {"itens": [1]}, "z": %s, "a": [{"id": "decoy"}]}',
        ]
        malformed_envelopes = ["%s]", "%s <html>", '{"itens": %s', "%s, 1"]
        return (
            self.choice(malformed_envelopes if self.random() < 0.04 else envelopes)
            % json_array
        )

    def page_tries(self, page: dict, count: int) -> list[dict]:
        statuses = self.choices(
            [429, 500, 503, None], k=self.choices([0, 1, 2, 3], [30, 4, 3, 1])[0]
        )
        statuses += self.choices(
            [200, 302, 404], [30, 1, 1], k=self.choice([1, 1, 1, 2])
        )
        return [
            {
                **page,
                "attempt": attempt,
                "fetched_at": self.moment(),
                "http_status": status,
                "body": (
                    self.body(page["empresa_id"], page["endpoint"], count)
                    if status
                    else None
                ),
                "erro": None if status else self.choice([None, "timed out"]),
            }
            for attempt, status in enumerate(statuses, 1)
            if self.random() < 0.98
        ]


def _generate_registry(gen: _DataGenerator) -> list[dict]:
    last_syncs = {"": None, "zé": NOW - timedelta(minutes=60)}
    expiries = [None, NOW + timedelta(seconds=60), NOW + timedelta(seconds=61)]
    return [
        {
            "id": tenant,
            "nome": gen.choice(TEXTS[1:]),
            "cnpj": gen.choice(TAX_IDS[:6]),
            "ativo": tenant != "t6",
            "sync_ativo": tenant != "t7",
            "refresh_token_enc": (
                None if tenant == "t8" else gen.choice([b"", b"\x00opaque"])
            ),
            "access_token_enc": gen.choice([None, b"opaque", b"opaque"]),
            "access_token_expira": gen.choice(expiries),
            "sync_frequencia_min": 60,
            "ultimo_sync_em": last_syncs.get(tenant, NOW - timedelta(minutes=61)),
            "criado_em": gen.moment(),
            "atualizado_em": gen.moment(),
        }
        for tenant in REGISTERED_TENANTS
    ]


def _generate_control_tables(gen: _DataGenerator) -> dict:
    tokens = [None, "", "tok-a", " tok ção ", "x" * 500]
    requests = [
        {
            "request_id": request_id,
            "requested_at": gen.moment(3),
            "acao": gen.choices(
                ["create", "update", "sync", "deactivate", "purge", "SYNC"],
                [20, 40, 15, 3, 2, 1],
            )[0],
            "empresa_id": gen.choice([None, "orphan", *REGISTERED_TENANTS]),
            "nome": gen.choice(TEXTS[:6]),
            "cnpj": gen.choice(TAX_IDS),
            "email_contato": gen.choice([None, "books@example.com"]),
            "sync_ativo": gen.choice([None, True, False]),
            "sync_frequencia_min": gen.choice([None, None, 4, 5, 90]),
        }
        for request_id in range(160)
    ]
    grants = [
        {
            "grant_id": grant_id,
            "empresa_id": gen.choice(TENANTS_WITH_DATA),
            "granted_at": gen.moment(1),
            "access_token": gen.choice(tokens),
            "refresh_token": gen.choice(tokens[:4]),
            "expires_in": gen.choice([None, 0, -5, 2_000_000_000]),
        }
        for grant_id in range(25)
    ]
    run_log = [
        {
            "id": log_id,
            "empresa_id": gen.choice(TENANTS_WITH_DATA),
            "endpoint": gen.choice([*FEEDS[:3], "vendas", "vendas", "parcelas", ""]),
            "iniciado_em": gen.moment(6),
            "finalizado_em": gen.choice([None, gen.moment(6)]),
            "status": gen.choice(["success", "error", "error", "running", "ERROR"]),
            "registros": gen.choice([None, 0, 2_000_000_000]),
            "mensagem_erro": gen.choice(TEXTS),
        }
        for log_id in range(400)
    ]
    return {
        tables.REGISTRY: _generate_registry(gen),
        tables.TENANT_REQUESTS: gen.with_repeats(requests),
        tables.TOKEN_GRANTS: gen.with_repeats(grants),
        tables.RUN_LOG: run_log,
    }


def _generate_api_pages(gen: _DataGenerator) -> list[dict]:
    attempts = []
    for run_id, tenant in enumerate(TENANTS_WITH_DATA[2:], 2**40):
        run = {"empresa_id": tenant, "run_id": run_id}
        for endpoint, scan_no in [
            *((s.endpoint, s.scan_no) for s in SCANS),
            ("vendas", 2),
            ("x", 1),
        ]:
            page_sizes = gen.choices(
                [[4], [0], [100, 3], [100, 101, 0], [99, 2], []], [20, 2, 2, 1, 1, 1]
            )[0]
            for page_no, page_size in enumerate(
                page_sizes, gen.choices([1, 0], [20, 1])[0]
            ):
                page = {
                    **run,
                    "endpoint": endpoint,
                    "scan_no": scan_no,
                    "page_no": page_no,
                }
                attempts += gen.page_tries(page, page_size)
        for scan_no in range(6):
            event_id = gen.record_id(
                tenant, gen.choice(["contas_pagar", "contas_receber"])
            )
            page = {
                "endpoint": "parcelas",
                "scan_no": scan_no,
                "page_no": gen.choice([1, 1, 1, 2]),
            }
            attempts += gen.page_tries(
                {**run, **page, "evento_id": event_id}, gen.choice([0, 2, 3])
            )
    return gen.with_repeats(attempts)


def _generate_record_tables(gen: _DataGenerator) -> dict:
    staged = {}
    for _ in range(400):
        tenant = gen.choice(TENANTS_WITH_DATA)
        endpoint = gen.choice([*FEEDS, "parcelas", "x"])
        record_id = gen.record_id(tenant, endpoint)
        if record_id is not None and tenant != "Zé":
            staged[tenant, endpoint, record_id] = {
                "empresa_id": tenant,
                "endpoint": endpoint,
                "id_externo": record_id,
                "payload": gen.choices(
                    [gen.payload(tenant, endpoint, record_id), "[]"], [30, 1]
                )[0],
                "sincronizado_em": gen.moment(2),
            }
    feed_records = []
    for pos in range(600):
        tenant = gen.choice(TENANTS_WITH_DATA)
        endpoint = gen.choice(FEEDS)
        payload = gen.record(tenant, endpoint)
        feed_records.append(
            {
                "empresa_id": tenant,
                "endpoint": endpoint,
                "run_id": gen.choice([9, 10, 2**40]),
                "scan_no": gen.choice([1, 2]),
                "page_no": gen.choice([1, 2, 10]),
                "pos": pos,
                "landed_at": gen.moment(),
                "payload": gen.choices(
                    [payload, None, payload[:-1], payload + "}"], [40, 1, 1, 1]
                )[0],
            }
        )
    return {
        tables.STAGING: list(staged.values()),
        tables.FEED_RECORDS: gen.with_repeats(feed_records),
    }


def _generate_mart_tables(gen: _DataGenerator) -> dict:
    def generate_rows(table, count, num_ids, **factories):
        pools = {
            "boolean": [None, True, False],
            "string": TEXTS,
            tables.MONEY: AMOUNTS,
            "int": [1],
        }

        def generate_value(column, dtype):
            if column in factories:
                return factories[column]()
            return gen.day() if dtype == "date" else gen.choice(pools[dtype])

        return [
            {c: generate_value(c, dtype) for c, dtype in table.columns.items()}
            | dict(zip(table.key, key))
            for key in gen.keyed(count, num_ids)
        ]

    def one_of(*choices):
        return lambda: gen.choice(choices)

    return {
        tables.CATEGORIES: generate_rows(
            tables.CATEGORIES,
            300,
            20,
            tipo=one_of(
                "RECEITA",
                "RECEITA",
                "RECEITA",
                "DESPESA",
                "DESPESA",
                "receita",
                "",
                None,
            ),
            categoria_pai_id=lambda: gen.small_id(20),
        ),
        tables.COST_CENTERS: generate_rows(tables.COST_CENTERS, 40, 12),
        tables.ACCOUNTS: generate_rows(tables.ACCOUNTS, 40, 12),
        tables.INSTALLMENTS: generate_rows(
            tables.INSTALLMENTS,
            2200,
            3000,
            evento_id=one_of("1", "2"),
            tipo=one_of(*["RECEBER", "PAGAR"] * 5, "receber", ""),
            status=one_of(*STATUSES),
            data_pagamento=lambda: gen.choice([None, gen.day()]),
            categoria_id=lambda: gen.small_id(22),
            centro_custo_id=gen.small_id,
            conta_id=gen.small_id,
        )
        + [{"empresa_id": "t9", "parcela_id": "", "evento_id": "", "tipo": "RECEBER"}],
        tables.SALES: generate_rows(
            tables.SALES,
            2200,
            3000,
            numero=one_of(None, "9", "10", "010"),
            status=one_of(None, "APROVADO", "aprovado", "APROVADO ", "CANCELADO"),
            cliente_id=lambda: gen.small_id(300),
            valor_total=one_of(*AMOUNTS[:-1], Decimal("-0.03")),
        ),
    }


def write_edge_case_export(output_dir: Path, seed: int = 1) -> None:
    """Write all tables to ``output_dir`` as Parquet, excluding warehouse-only columns."""
    gen = _DataGenerator(seed)
    warehouse_columns = {
        tables.STAGING: ["hash_payload", *tables.POSITION],
        tables.RUN_LOG: ["run_id"],
    }
    records_by_table = (
        _generate_control_tables(gen)
        | {tables.API_PAGES: _generate_api_pages(gen)}
        | _generate_record_tables(gen)
        | _generate_mart_tables(gen)
    )
    for table, records in records_by_table.items():
        arrow_table = make_arrow_table(table, records).drop_columns(
            warehouse_columns.get(table, [])
        )
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
