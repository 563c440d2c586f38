"""Exact top-k inner product search, using one M-tree per block of vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.corpus import deduplicate_by_id
from ledgerspark.llm.execution import bucket_count, hash_bucket
from ledgerspark.llm.mtree import NO_SCORE, MTree

BLOCK_VECTORS = 2**14
BLOCK_QUERIES = 2**13
_HIT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def quantize(embedding: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is not a finite long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_vectors: int = BLOCK_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column (see ``quantize``). Ties go to
    the smaller id, and a query with fewer than ``k`` candidates returns all of them. Only vectors
    of equal dimension are compared. A vector is skipped if it is null, contains a null, or has a
    norm so large that an inner product could overflow a long.

    Each query block is searched against the tree of each vector block, so memory is bounded by the
    two block sizes, and each search emits at most ``k`` hits per query.
    """
    if k < 1:
        raise ValueError(f"k is at least 1, not {k}")
    queries = _prepare_vectors(queries)
    vectors = _prepare_vectors(vectors)
    num_blocks = {
        "query_block": max(1, math.ceil(queries.count() / block_queries)),
        "vector_block": bucket_count(vectors, vectors.count(), block_vectors),
    }

    def assign_blocks(df: DataFrame, hash_col: str, replica_col: str):
        replicas = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(num_blocks[replica_col] - 1))
        )
        return df.select(
            "*",
            hash_bucket("vec_id", num_blocks[hash_col]).alias(hash_col),
            replicas.alias(replica_col),
        )

    hits = (
        assign_blocks(queries, "query_block", "vector_block")
        .groupBy(*num_blocks)
        .cogroup(
            assign_blocks(vectors, "vector_block", "query_block").groupBy(*num_blocks)
        )
        .applyInArrow(
            lambda query_block, vector_block: _search_block(
                query_block, vector_block, k, exclude_own_id
            ),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return deduplicate_by_id(typed, "vec_id", "vector")


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension as ``(ids, matrix)``, omitting empty groups."""
    dimensions = pc.list_value_length(table["vector"])
    groups = {}
    for dimension in pc.unique(dimensions).drop_null().to_pylist():
        group = table.filter(pc.equal(dimensions, dimension))
        # Fill null components with a sentinel large enough to fail the norm check below.
        components = pc.list_flatten(group["vector"]).fill_null(2**32).to_numpy()
        matrix = components.reshape(len(group), dimension)
        is_valid = (matrix.astype(np.float64) ** 2).sum(axis=1) < 0.999 * 2**63
        if is_valid.any():
            groups[dimension] = group["vec_id"].to_numpy()[is_valid], matrix[is_valid]
    return groups


def _search_block(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    query_groups = _group_by_dimension(queries)
    vector_groups = _group_by_dimension(vectors)
    hits = [_HIT_SCHEMA.empty_table()]
    for dimension in query_groups.keys() & vector_groups.keys():
        ids, matrix = query_groups[dimension]
        top_k = MTree(*vector_groups[dimension]).search(
            matrix, k, ids if exclude_own_id else None
        )
        is_hit = top_k.scores != NO_SCORE
        hits.append(
            pa.table(
                [ids[is_hit.nonzero()[0]], top_k.ids[is_hit], top_k.scores[is_hit]],
                schema=_HIT_SCHEMA,
            )
        )
    return pa.concat_tables(hits)
