"""Category hierarchy and rollup reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import cast_to_total_type, total
from ledgerspark.operators.hierarchy import find_roots, subtree_totals
from ledgerspark.session import checkpoint
from ledgerspark.tables import TENANT


def _category_nodes(categories: DataFrame) -> DataFrame:
    return categories.selectExpr(
        TENANT, "categoria_id AS node", "categoria_pai_id AS parent", "nome"
    )


def category_tree(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and ancestor chain status (rooted, dangling or cycle)."""
    chain_status = (
        F.when(F.col("root").isNull(), "cycle")
        .when(F.col("root.parent").isNull(), "rooted")
        .otherwise("dangling")
    )
    return find_roots(_category_nodes(categories)).select(
        TENANT,
        F.col("node").alias("categoria_id"),
        chain_status.alias("chain"),
        F.col("root.node").alias("root_id"),
        F.col("root.nome").alias("root_nome"),
        F.col("depth").cast("int"),
    )


def category_rollup(categories: DataFrame, installments: DataFrame) -> DataFrame:
    """Roll up entry counts and amounts over each category and all its descendants."""
    join_keys = [TENANT, "node"]
    direct_totals = installments.groupBy(
        TENANT, F.col("categoria_id").alias("node")
    ).agg(
        F.count("*").alias("qtd_lancamentos"),
        total("valor_previsto").alias("valor_previsto"),
        total("valor_pago").alias("valor_realizado"),
    )
    node_totals = checkpoint(
        _category_nodes(categories)
        .join(direct_totals, join_keys, "left")
        .fillna(0)
        .withColumn("qtd_categorias", F.lit(1).cast("bigint"))
    )
    measures = (
        "qtd_categorias",
        "qtd_lancamentos",
        "valor_previsto",
        "valor_realizado",
    )
    attributes = node_totals.selectExpr(
        *join_keys, "nome", "valor_realizado AS realizado_proprio"
    )
    return attributes.join(subtree_totals(node_totals, measures), join_keys).select(
        TENANT,
        F.col("node").alias("categoria_id"),
        "nome",
        "qtd_categorias",
        "qtd_lancamentos",
        cast_to_total_type(F.col("valor_previsto")),
        cast_to_total_type(F.col("valor_realizado")),
        "realizado_proprio",
    )
