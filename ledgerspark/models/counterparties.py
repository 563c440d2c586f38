"""Entity resolution for counterparty names in a tenant's installments and sales.

Two spellings resolve to the same counterparty if

1. they differ only in case, accents, Unicode form, spacing or punctuation; or
2. they have the same most frequent customer id in sales, as after a name change; or
3. one only lacks the other's legal form, and no conflicting form or customer id shares that name.

Each rule is a grouping key, which avoids pairwise comparisons. There is no fuzzy matching:
attributing a debt to the wrong company is worse than listing a company twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import (
    PAYABLE,
    RECEIVABLE,
    is_open,
    is_ledger_side,
    open_balance,
)
from ledgerspark.functions.money import total
from ledgerspark.functions.text import fold, without_legal_form
from ledgerspark.operators.frames import lookup_join, union_all
from ledgerspark.session import checkpoint
from ledgerspark.tables import TENANT

_COUNT_COLUMNS = ("qtd_parcelas", "qtd_vendas")
_AMOUNT_COLUMNS = ("saldo_a_receber", "saldo_a_pagar", "receita")


def _total_aggregations() -> list[Column]:
    return [
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS),
        *(total(a).alias(a) for a in _AMOUNT_COLUMNS),
    ]


def _most_frequent(column: str, frequency: Column) -> Column:
    return F.min_by(column, F.struct(-frequency, column))


def match_counterparties(installments: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per tenant and spelling (``nome``), with its open balances and revenue.

    All spellings of a counterparty share a ``counterparty_id``, and ``counterparty`` is the most
    frequent spelling. Both are null for a missing or blank name, which matches nothing.
    """
    mentions = checkpoint(_mentions(installments, sales))
    spellings = mentions.groupBy(TENANT, "name_key", "nome").agg(*_total_aggregations())
    matched = checkpoint(
        lookup_join(spellings, _identities(mentions), [TENANT, "name_key"])
    )
    entity_keys = [TENANT, "counterparty_id"]
    frequency = F.col("qtd_parcelas") + F.col("qtd_vendas")
    canonical_names = matched.groupBy(*entity_keys).agg(
        _most_frequent("nome", frequency).alias("counterparty")
    )
    return lookup_join(matched, canonical_names, entity_keys).select(
        TENANT,
        "nome",
        "counterparty_id",
        "counterparty",
        *_COUNT_COLUMNS,
        *_AMOUNT_COLUMNS,
    )


def counterparty_balances(matches: DataFrame) -> DataFrame:
    """Sum open balances and revenue from ``match_counterparties`` per resolved counterparty."""
    return matches.groupBy(TENANT, "counterparty_id", "counterparty").agg(
        F.count("nome").alias("spellings"), *_total_aggregations()
    )


def _mentions(installments: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate by spelling and customer id, so each distinct name is normalized only once."""
    installment_mentions = installments.select(
        TENANT,
        F.col("pessoa_nome").alias("nome"),
        F.lit(1).alias("qtd_parcelas"),
        F.when(is_open() & is_ledger_side(RECEIVABLE), open_balance()).alias(
            "saldo_a_receber"
        ),
        F.when(is_open() & is_ledger_side(PAYABLE), open_balance()).alias(
            "saldo_a_pagar"
        ),
    )
    sale_mentions = sales.selectExpr(
        TENANT,
        "cliente_nome AS nome",
        "cliente_id",
        "1 AS qtd_vendas",
        "valor_total AS receita",
    )
    return (
        union_all([installment_mentions, sale_mentions])
        .fillna(0, list(_COUNT_COLUMNS))
        .groupBy(TENANT, "nome", "cliente_id")
        .agg(*_total_aggregations())
        .withColumn("name_key", F.nullif(fold("nome"), F.lit("")))
    )


def _identities(mentions: DataFrame) -> DataFrame:
    """Assign a ``counterparty_id`` to each normalized name."""
    customer_id = F.nullif("cliente_id", F.lit(""))
    sales_count = F.when(F.col("customer").isNotNull(), F.col("qtd_vendas")).otherwise(
        0
    )
    names = (
        mentions.where(F.col("name_key").isNotNull())
        .groupBy(TENANT, "name_key", customer_id.alias("customer"))
        .agg(F.sum("qtd_vendas").alias("qtd_vendas"))
        .groupBy(TENANT, "name_key")
        .agg(_most_frequent("customer", sales_count).alias("customer"))
        .withColumn("stem", without_legal_form("name_key"))
    )
    name_with_legal_form = F.nullif("name_key", "stem")

    def is_unambiguous(value: Column | str) -> Column:
        return F.min(value).eqNullSafe(F.max(value))

    stems = names.groupBy(TENANT, "stem").agg(
        (is_unambiguous("customer") & is_unambiguous(name_with_legal_form)).alias(
            "is_one"
        ),
        F.max("customer").alias("stem_customer"),
    )

    def build_match_key(customer_column: str, name_column: str) -> Column:
        return F.coalesce(F.concat(F.lit("#"), customer_column), name_column)

    match_key = F.when(
        F.col("is_one"), build_match_key("stem_customer", "stem")
    ).otherwise(build_match_key("customer", "name_key"))
    return lookup_join(names, stems, [TENANT, "stem"]).select(
        TENANT,
        "name_key",
        F.md5(F.concat_ws("/", TENANT, match_key)).alias("counterparty_id"),
    )
