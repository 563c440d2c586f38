"""Feed definitions for the accounting API: endpoints, filters and pagination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

CATEGORY_FEED = "categorias"
COST_CENTER_FEED = "centros_custo"
ACCOUNT_FEED = "contas_financeiras"
PAYABLE_FEED = "contas_pagar"
RECEIVABLE_FEED = "contas_receber"
SALE_FEED = "vendas"
INSTALLMENT_FEED = "parcelas"

LEDGER_FEEDS = (PAYABLE_FEED, RECEIVABLE_FEED)

# Feed statuses in the run log.
RUNNING = "running"
SUCCESS = "success"
ERROR = "error"

# Pagination request parameters.
PAGE_NUMBER_PARAM = "pagina"
PAGE_SIZE_PARAM = "tamanho_pagina"

DUE_DAYS_BACK = 1095
DUE_DAYS_AHEAD = 730


def get_due_date_range(as_of: date) -> tuple[date, date]:
    """Return the inclusive due date range for fetching payables and receivables."""
    return as_of - timedelta(days=DUE_DAYS_BACK), as_of + timedelta(days=DUE_DAYS_AHEAD)


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination and retry settings for a scan.

    A scan starts at ``first_page``, tries each page up to ``max_attempts`` times, and stops at the
    first page with fewer than ``page_size`` records.
    """

    first_page: int = 1
    page_size: int = 100
    max_attempts: int = 3

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.max_attempts < 1:
            raise ValueError("page_size and max_attempts must be at least 1")


@dataclass(frozen=True)
class Scan:
    """A paginated API listing. A feed is read by running its scans in ``scan_no`` order."""

    endpoint: str
    scan_no: int
    path: str
    filters: Mapping[str, str] = field(default_factory=dict)

    def parameters(
        self, as_of: date, overrides: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Return the scan's request filters; ``overrides`` take precedence over the defaults."""
        parameters = dict(self.filters)
        if self.endpoint in LEDGER_FEEDS:
            start_date, end_date = get_due_date_range(as_of)
            parameters["data_vencimento_de"] = start_date.isoformat()
            parameters["data_vencimento_ate"] = end_date.isoformat()
        return {**parameters, **(overrides or {})}


# API paths and required filters for the scans in a single run.
SCANS = (
    Scan(CATEGORY_FEED, 1, "/categorias", {"tipo": "RECEITA"}),
    Scan(CATEGORY_FEED, 2, "/categorias", {"tipo": "DESPESA"}),
    Scan(COST_CENTER_FEED, 1, "/centro-de-custo", {"filtro_rapido": "TODOS"}),
    Scan(ACCOUNT_FEED, 1, "/conta-financeira", {"filtro_rapido": "TODOS"}),
    Scan(PAYABLE_FEED, 1, "/financeiro/eventos-financeiros/contas-a-pagar/buscar"),
    Scan(RECEIVABLE_FEED, 1, "/financeiro/eventos-financeiros/contas-a-receber/buscar"),
    Scan(SALE_FEED, 1, "/venda/busca"),
)
INSTALLMENT_PATH = "/financeiro/eventos-financeiros/{evento_id}/parcelas"

FEEDS = tuple(dict.fromkeys(scan.endpoint for scan in SCANS))
