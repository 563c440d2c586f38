"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a ring, and a key maps to the first node clockwise from its
hash. Once a shard reaches capacity, overflow keys continue clockwise. This guarantees balanced
shards, and adding a shard or new keys reassigns few existing keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import GOLDEN_RATIO_64, mix64
from ledgerspark.llm.execution import materialize
from ledgerspark.operators.frames import union_all

_KEYS_PER_SLICE = 2**17
_MIN_SLICE_BITS = 6


class HashRing:
    """A consistent hash ring. Each shard's virtual nodes are placed independently of the others."""

    def __init__(self, shards: Iterable[int], virtual_nodes: int) -> None:
        owners = np.repeat(np.fromiter(shards, np.uint64), virtual_nodes)
        node_indices = np.arange(len(owners), dtype=np.uint64) % virtual_nodes
        points = mix64((owners << 32 | node_indices) + GOLDEN_RATIO_64).view(np.int64)
        order = np.argsort(points)
        self.points = points[order]
        self.owners = owners[order].astype(np.int32)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the shard that owns the first node at or after each position."""
        return self.owners.take(np.searchsorted(self.points, positions), mode="wrap")


def shard_capacities(num_keys: int, shards: int, slack: float) -> list[int]:
    """Return each shard's maximum key count. Without slack, these sum to exactly ``num_keys``."""
    if slack > 0:
        return [math.ceil((1 + slack) * num_keys / shards)] * shards
    return [num_keys // shards + (shard < num_keys % shards) for shard in range(shards)]


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 1024,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each distinct non-null ``key`` a ``shard`` and a zero-based ``slot`` within it.

    Shards are capped at ``1 + slack`` times the average load, rounded up; without slack, counts
    differ by at most one. More slack means fewer reassignments when keys or shards change. Keys
    from earlier passes take priority, with ties broken by a key hash that also randomizes slots.

    Each pass processes all pending keys at once and fills at least one shard if any overflow. Later
    passes only handle the overflow from the first, a few percent of the keys.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    pending_df = materialize(df.select(F.col(key).alias("key")).dropna().distinct())
    num_keys = pending_df.count()
    capacities = np.array(shard_capacities(num_keys, shards, slack))
    loads = np.zeros(shards, np.int64)
    within_capacity = F.col("slot") < F.lit(capacities)[F.col("shard")]
    assigned_dfs = [
        pending_df.limit(0).withColumns(
            {"shard": F.lit(0), "slot": F.lit(0).cast("long")}
        )
    ]
    while num_pending := num_keys - int(loads.sum()):
        if num_pending < num_keys:
            pending_df = pending_df.coalesce(math.ceil(num_pending / _KEYS_PER_SLICE))
        ring = HashRing(np.flatnonzero(loads < capacities), virtual_nodes)
        candidates_df, shard_counts = _assign_slots(
            pending_df, ring, loads, num_pending
        )
        assigned_dfs.append(candidates_df.where(within_capacity))
        pending_df = candidates_df.where(~within_capacity).select("key")
        loads = np.minimum(loads + shard_counts, capacities)
    return union_all(assigned_dfs).toDF(key, "shard", "slot")


def _assign_slots(
    keys: DataFrame, ring: HashRing, loads: np.ndarray, num_keys: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each key's shard and slot (offset by the shard's load), and the key count per shard.

    A shard's keys are ranked in slices so that no single task sorts them all. Only the slice sizes
    are collected to the driver, roughly one value per 100,000 keys.
    """
    bits = max(
        _MIN_SLICE_BITS, (num_keys // len(loads) // _KEYS_PER_SLICE).bit_length()
    )
    priority = F.xxhash64("key", F.lit("priority"))
    shard = _apply_vectorized(F.xxhash64("key"), ring.owners_of)
    slice_id = (
        F.shiftleft(shard, bits) + F.shiftright(priority, 64 - bits) + 2 ** (bits - 1)
    )
    sliced_df = keys.withColumn("slice", slice_id)

    slice_ids, counts = (
        values.to_numpy() for values in sliced_df.groupBy("slice").count().toArrow()
    )
    sizes = (
        np.bincount(slice_ids, counts, len(loads) << bits)
        .astype(np.int64)
        .reshape(-1, 1 << bits)
    )
    first_slots = loads[:, None] + sizes.cumsum(axis=1) - sizes
    rank = F.row_number().over(Window.partitionBy("slice").orderBy(priority, "key"))
    candidates_df = sliced_df.withColumn(
        "first", _apply_vectorized(F.col("slice"), first_slots.take)
    ).select(
        "key",
        F.shiftright("slice", bits).cast("int").alias("shard"),
        (F.col("first") + rank - 1).alias("slot"),
    )
    return materialize(candidates_df), sizes.sum(axis=1)


def _apply_vectorized(col: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf("long")
    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array(func(values.to_numpy()), pa.int64())

    return apply_to_batch(col)
