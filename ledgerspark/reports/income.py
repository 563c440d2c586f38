"""Income reports by category, month and cost center.

Installments are pre-aggregated by category id before joining to a dimension, so a category with a
large share of the ledger does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import display
from ledgerspark.functions.ledger import EXPENSE, REVENUE
from ledgerspark.functions.money import cast_to_total_type, or_zero, total
from ledgerspark.operators.ordering import number_rows, top_per_group
from ledgerspark.tables import TENANT


def _month(date_column: str = "data_vencimento") -> Column:
    return F.trunc(date_column, "month").alias("mes")


def category_totals(
    installments: DataFrame, categories: DataFrame, *group_by: Column, how: str = "left"
) -> DataFrame:
    """Aggregate installments by category id and ``group_by``, then join the category attributes.

    Returns entry counts and planned and paid amounts. A ``left`` join keeps uncategorized and
    unmatched installments; an ``inner`` join drops them.
    """
    totals = installments.groupBy(TENANT, "categoria_id", *group_by).agg(
        F.count("*").alias("qtd_lancamentos"),
        F.sum("valor_previsto").alias("valor_previsto"),
        F.sum("valor_pago").alias("valor_pago"),
    )
    attributes = categories.selectExpr(
        TENANT,
        "categoria_id",
        "nome AS categoria",
        "tipo AS tipo_categoria",
        "considera_custo_dre",
    )
    return totals.join(attributes, [TENANT, "categoria_id"], how)


def _add_row_numbers(report: DataFrame, *order_by: Column) -> DataFrame:
    return number_rows(report, [TENANT], order_by).withColumn(
        "row_no", F.col("row_no").cast("int")
    )


def income_trailing(
    installments: DataFrame, categories: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Sum the amounts paid since ``days`` days before ``as_of``, by category name and type."""
    recent = installments.where(F.col("data_pagamento") >= as_of - timedelta(days=days))
    report = (
        category_totals(recent, categories, how="inner")
        .groupBy(TENANT, "categoria", F.col("tipo_categoria").alias("tipo"))
        .agg(cast_to_total_type(F.sum("valor_pago")).alias("realizado"))
    )
    return _add_row_numbers(
        report,
        F.asc_nulls_last("tipo"),
        F.desc_nulls_first("realizado"),
        F.asc_nulls_last("categoria"),
    )


def income_by_month(
    installments: DataFrame, categories: DataFrame, date_column: str = "data_vencimento"
) -> DataFrame:
    """Sum planned and realized amounts by month and category name; each installment counts once."""
    return (
        category_totals(installments, categories, _month(date_column))
        .groupBy(TENANT, "mes", "tipo_categoria", "categoria")
        .agg(
            total("valor_previsto").alias("valor_previsto"),
            total("valor_pago").alias("valor_realizado"),
            F.sum("qtd_lancamentos").alias("qtd_lancamentos"),
        )
    )


def income_monthly(
    installments: DataFrame, categories: DataFrame, date_column: str = "data_vencimento"
) -> DataFrame:
    """Return the ``income_by_month`` rows numbered in display order, latest month first."""
    return _add_row_numbers(
        income_by_month(installments, categories, date_column),
        F.desc_nulls_first("mes"),
        F.asc_nulls_last("tipo_categoria"),
        F.asc_nulls_last("categoria"),
    )


def format_income(monthly: DataFrame) -> DataFrame:
    """Format the ``income_monthly`` rows for display."""
    return monthly.select(
        TENANT,
        "row_no",
        display.format_iso_date(F.col("mes")).alias("mes_iso"),
        display.format_month(F.col("mes")).alias("mes"),
        display.text_or_default("tipo_categoria").alias("tipo_categoria"),
        display.text_or_default("categoria", display.NO_CATEGORY).alias("categoria"),
        display.format_money(F.col("valor_previsto")).alias("valor_previsto"),
        display.format_money(F.col("valor_realizado")).alias("valor_realizado"),
        display.format_integer(F.col("qtd_lancamentos")).alias("qtd_lancamentos"),
    )


def category_ranking(
    installments: DataFrame,
    categories: DataFrame,
    category_types: Sequence[str] = (REVENUE, EXPENSE),
    top_n: int = 10,
) -> DataFrame:
    """Return the top category names by realized amount for each tenant and category type."""
    selected_categories = categories.where(
        F.col("tipo").isin(*(t.upper() for t in category_types))
    )
    totals_by_name = (
        category_totals(installments, selected_categories, how="inner")
        .groupBy(TENANT, "tipo_categoria", "categoria")
        .agg(
            F.sum("valor_pago").alias("realizado"),
            total("valor_previsto").alias("previsto"),
        )
    )
    order_by = [F.desc_nulls_last("realizado"), F.asc_nulls_last("categoria")]
    return top_per_group(
        totals_by_name, [TENANT, "tipo_categoria"], order_by, top_n
    ).select(
        TENANT,
        "tipo_categoria",
        "row_no",
        display.text_or_default("categoria", display.NO_CATEGORY).alias("categoria"),
        cast_to_total_type(or_zero("realizado")).alias("realizado"),
        "previsto",
    )


def income_statement(installments: DataFrame, categories: DataFrame) -> DataFrame:
    """Return revenue, cost, expense, net income and year-to-date net income by due month."""
    category_type = F.col("tipo_categoria")
    line_item = (
        F.when(category_type == REVENUE, "receita")
        .when((category_type == EXPENSE) & F.col("considera_custo_dre"), "custo")
        .when(category_type == EXPENSE, "despesa")
        .otherwise("sem_classe")
    )
    line_items = ("receita", "custo", "despesa", "sem_classe")
    ytd_window = Window.partitionBy(TENANT, F.year("mes")).orderBy("mes")
    dated_installments = installments.where(F.col("data_vencimento").isNotNull())
    return (
        category_totals(dated_installments, categories, _month())
        .groupBy(TENANT, "mes")
        .agg(
            *(total("valor_pago", line_item == name).alias(name) for name in line_items)
        )
        .withColumn(
            "resultado", cast_to_total_type(F.expr("receita - custo - despesa"))
        )
        .withColumn(
            "resultado_ano", cast_to_total_type(F.sum("resultado").over(ytd_window))
        )
    )


def cost_center_monthly(installments: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Compare planned and realized amounts by cost center, ledger side and due month."""
    join_keys = [TENANT, "centro_custo_id"]
    totals = installments.groupBy(*join_keys, "tipo", _month()).agg(
        F.count("*").alias("qtd_lancamentos"),
        total("valor_previsto").alias("valor_previsto"),
        total("valor_pago").alias("valor_realizado"),
    )
    names = cost_centers.selectExpr(
        TENANT, "centro_id AS centro_custo_id", "nome AS centro_nome"
    )
    return totals.join(names, join_keys, "left").select(
        *join_keys,
        "tipo",
        "mes",
        "centro_nome",
        "qtd_lancamentos",
        "valor_previsto",
        "valor_realizado",
        cast_to_total_type(F.expr("valor_realizado - valor_previsto")).alias(
            "diferenca"
        ),
    )
