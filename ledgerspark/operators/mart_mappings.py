"""Mappings from each feed's payloads to mart rows.

The API has used three payload schema versions: the current one, sales structured like receivables
("accrual"), and flat camelCase records. Unmapped columns are null in new rows and keep their
stored value in an upsert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark import feeds
from ledgerspark.functions.ledger import get_ledger_side
from ledgerspark.operators.mapping import Payload, PayloadMapping


def is_settled(payload: Payload) -> Column:
    """Check whether the paid amount is positive and covers the total, before rounding."""
    paid_amount = payload.unrounded_amount("pago")
    return (paid_amount > 0) & (paid_amount >= payload.unrounded_amount("total"))


def settlement_date(payload: Payload) -> Column:
    """Return a settled record's last-modified date, since the feed has no payment date."""
    return payload.date("data_alteracao", only_if=is_settled(payload))


def translated_status(payload: Payload) -> Column:
    """Return the Portuguese status, falling back to the raw API status."""
    return F.coalesce(payload.text("status_traduzido"), payload.text("status"))


def _upper_or_empty(text: Column) -> Column:
    return F.coalesce(F.upper(text), F.lit(""))


def _map_category(payload: Payload) -> dict[str, Column]:
    return {
        "categoria_id": F.col("id_externo"),
        "nome": payload.text("nome"),
        "tipo": _upper_or_empty(payload.text("tipo")),
        "categoria_pai_id": payload.text("categoria_pai"),
        "considera_custo_dre": payload.flag("considera_custo_dre", default=False),
    }


def _map_cost_center(payload: Payload) -> dict[str, Column]:
    return {
        "centro_id": F.col("id_externo"),
        "nome": payload.text("nome"),
        "ativo": payload.flag("ativo", default=True),
    }


def _map_account(
    payload: Payload, balance_member: str = "saldo_inicial"
) -> dict[str, Column]:
    return {
        "conta_id": F.col("id_externo"),
        "nome": payload.text("nome"),
        "tipo": payload.text("tipo"),
        "saldo_inicial": payload.amount(balance_member),
        "ativo": payload.flag("ativo", default=True),
    }


def _map_installment(payload: Payload) -> dict[str, Column]:
    """Allocate the full amount to the first category and cost center to avoid double counting."""
    return {
        "parcela_id": F.col("id_externo"),
        "evento_id": F.col("id_externo"),
        "tipo": get_ledger_side(F.col("endpoint")),
        "valor_previsto": payload.amount("total"),
        "valor_pago": payload.amount("pago"),
        "data_vencimento": payload.date("data_vencimento"),
        "data_pagamento": settlement_date(payload),
        "status": translated_status(payload),
        "categoria_id": payload.text("categorias[0].id"),
        "centro_custo_id": payload.text("centros_de_custo[0].id"),
        "pessoa_nome": payload.text("cliente.nome"),
        "descricao": payload.text("descricao"),
    }


def _map_sale(payload: Payload) -> dict[str, Column]:
    sale_date = payload.date("data")
    return {
        "venda_id": F.col("id_externo"),
        "numero": payload.integer("numero").cast("string"),
        "data_venda": sale_date,
        "data_competencia": sale_date,
        "valor_total": payload.amount("total"),
        "cliente_id": payload.text("cliente.id"),
        "cliente_nome": payload.text("cliente.nome"),
        "status": payload.text("situacao.nome"),
        "descricao": payload.text("tipo"),
    }


def _map_accrual_sale(payload: Payload) -> dict[str, Column]:
    accrual_date = payload.date("data_competencia")
    return {
        "venda_id": F.col("id_externo"),
        "data_venda": accrual_date,
        "data_competencia": accrual_date,
        "data_vencimento": payload.date("data_vencimento"),
        "valor_total": payload.amount("total"),
        "valor_pago": payload.amount("pago"),
        "valor_aberto": payload.amount("nao_pago"),
        "cliente_id": payload.text("cliente.id"),
        "cliente_nome": payload.text("cliente.nome"),
        "status": translated_status(payload),
        "categoria_principal": payload.text("categorias[0].nome"),
        "descricao": payload.text("descricao"),
    }


def _map_flat_category(payload: Payload) -> dict[str, Column]:
    return {
        "categoria_id": F.col("id_externo"),
        "nome": payload.text("nome"),
        "tipo": F.upper(payload.text("tipo")),
        "ativo": payload.flag("ativo", default=True),
    }


def _map_flat_account(payload: Payload) -> dict[str, Column]:
    return _map_account(payload, balance_member="saldoInicial")


def _map_flat_installment(payload: Payload) -> dict[str, Column]:
    parent_side = get_ledger_side(payload.text("_evento_tipo"))
    return {
        "parcela_id": F.col("id_externo"),
        "evento_id": payload.required_text("_evento_id"),
        "tipo": F.coalesce(parent_side, _upper_or_empty(payload.text("tipo"))),
        "numero": payload.integer("numero"),
        "valor_previsto": payload.amount("valor"),
        "valor_pago": payload.amount("valorPago"),
        "data_vencimento": payload.date("dataVencimento"),
        "data_pagamento": payload.date("dataPagamento"),
        "status": _upper_or_empty(payload.text("status")),
        "categoria_id": payload.text("categoriaId"),
        "centro_custo_id": payload.text("centroCustoId"),
        "conta_id": payload.text("contaFinanceiraId"),
        "pessoa_nome": payload.text("pessoaNome"),
        "descricao": payload.text("descricao"),
    }


def _map_flat_sale(payload: Payload) -> dict[str, Column]:
    return {
        "venda_id": F.col("id_externo"),
        "numero": payload.text("numero"),
        "data_venda": payload.date("dataVenda"),
        "cliente_nome": payload.text("clienteNome"),
        "valor_total": payload.amount("valorTotal"),
        "valor_desconto": payload.amount("valorDesconto"),
        "status": _upper_or_empty(payload.text("status")),
    }


CATEGORY = PayloadMapping((feeds.CATEGORY_FEED,), _map_category)
COST_CENTER = PayloadMapping((feeds.COST_CENTER_FEED,), _map_cost_center)
ACCOUNT = PayloadMapping((feeds.ACCOUNT_FEED,), _map_account)
INSTALLMENT = PayloadMapping(feeds.LEDGER_FEEDS, _map_installment)
SALE = PayloadMapping((feeds.SALE_FEED,), _map_sale)
ACCRUAL_SALE = PayloadMapping((feeds.SALE_FEED,), _map_accrual_sale)
FLAT_CATEGORY = PayloadMapping((feeds.CATEGORY_FEED,), _map_flat_category)
FLAT_ACCOUNT = PayloadMapping((feeds.ACCOUNT_FEED,), _map_flat_account)
FLAT_INSTALLMENT = PayloadMapping((feeds.INSTALLMENT_FEED,), _map_flat_installment)
FLAT_SALE = PayloadMapping((feeds.SALE_FEED,), _map_flat_sale)
