"""Small DataFrame helpers for building and tuning query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, such as parsed JSON, evaluating them once per row.

    Catalyst's predicate pushdown inlines a projection's expressions into downstream filters, which
    would reparse a document for every predicate. A generator acts as an optimization barrier.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    packed = df.withColumn("_once", F.struct(*alias_columns(columns)))
    return packed.selectExpr(*passthrough_columns, "inline(array(_once))")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may be skewed on ``on`` to a lookup table with one row per key.

    Adaptive query execution splits a skewed join partition only when both sides come directly from
    a shuffle and nothing downstream relies on their partitioning. Neither holds next to an
    aggregation on the same key. Adding the key's hash to the join keys forces dedicated shuffles,
    so a hot key can be split. A small enough lookup table is still broadcast.
    """
    key_hash = F.xxhash64(*on)
    hashed_df, hashed_lookup = (
        side.withColumn("_key_hash", key_hash) for side in (df, lookup)
    )
    return hashed_df.join(hashed_lookup, [*on, "_key_hash"], how).drop("_key_hash")
