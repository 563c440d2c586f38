"""Similarity join blocking: group members into regions so each candidate pair is compared once.

A members DataFrame has the columns ``id``, ``region``, ``marks`` and ``weight``, plus a payload. A
member can belong to several regions. Pairs that share a mark are skipped, because they are
compared in another region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import differs_from_previous, runs, slice_by_weight
from ledgerspark.llm.execution import (
    LookupTable,
    bucket_count,
    hash_bucket,
    materialize,
    total,
)
from ledgerspark.llm.overlap import RegionMember
from ledgerspark.operators.frames import lookup_join

# Maximum weight a task compares at a time. A member's weight is roughly its shingle count.
MAX_REGION_WEIGHT = 2**21
NUM_PIVOTS = 8
_MEMBER_OVERHEAD = 128

# Maps a batch of a region's payloads and that region's pivot payloads to one value per member.
PivotMeasure = Callable[[pa.Array, pa.Array], pa.Array]


def assign_regions(signatures: DataFrame) -> DataFrame:
    """Assign sorted ``regions`` to each ``id`` so that ids with a common ``key`` share a region.

    Any function of the key would be a valid region. Two rounds of minimum-id propagation (the
    key's minimum id, then the minimum id sharing a key with it) map the many keys of a cluster of
    similar members to one region, so each payload is shuffled about once instead of once per key.
    """
    leaders = signatures.groupBy("key").agg(F.min("id").alias("leader"))
    edges = (
        lookup_join(signatures, leaders, ["key"], "inner")
        .select("id", "leader")
        .distinct()
    )
    leader_regions = edges.groupBy("id").agg(F.min("leader")).toDF("leader", "region")
    regions = F.sort_array(F.collect_set("region")).alias("regions")
    return (
        lookup_join(edges, leader_regions, ["leader"], "inner")
        .groupBy("id")
        .agg(regions)
    )


def explode_regions(df: DataFrame, size: Column) -> DataFrame:
    """Explode ``regions`` into members, marked so pairs are compared in their first shared one."""
    exploded_df = df.select("*", F.posexplode("regions").alias("earlier", "region"))
    marks = F.slice("regions", 1, F.col("earlier"))
    weight = size.cast("long") + _MEMBER_OVERHEAD
    return exploded_df.withColumns({"marks": marks, "weight": weight}).drop(
        "regions", "earlier"
    )


def split_by_region_size(
    members: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of regions that fit in a task, and those of oversized regions or None."""
    stats = members.groupBy("region").agg(
        F.sum("weight").alias("load"), F.count("*").alias("size")
    )
    is_oversized = (F.col("load") > capacity) & (F.col("size") > 2)
    oversized = LookupTable(stats.where(is_oversized).select("region"), "region")
    if not oversized.size:
        return members, None
    return oversized.join_to(members, "left_anti"), oversized.join_to(
        members, "left_semi"
    )


def with_pivot_measure(
    members: DataFrame, payload: str, measure: PivotMeasure, name: str, data_type: str
) -> DataFrame:
    """Sample pivots from each region and add column ``name`` with ``measure`` applied to them."""
    sample_hash = F.xxhash64("region", "id")
    sample_buckets = members.groupBy("region", F.pmod(sample_hash, NUM_PIVOTS))
    samples = sample_buckets.agg(F.min_by(payload, sample_hash).alias("pivot"))
    pivots = samples.groupBy("region").agg(
        F.sort_array(F.collect_list("pivot")).alias("pivots")
    )
    joined_df = lookup_join(members, pivots, ["region"], "inner").select(
        *members.columns, "pivots"
    )
    add_measure = partial(
        _apply_pivot_measure, payload=payload, measure=measure, name=name
    )
    schema = members.withColumn(name, F.lit(None).cast(data_type)).schema
    return materialize(joined_df.mapInArrow(add_measure, schema))


def _apply_pivot_measure(
    batches: Iterator[pa.RecordBatch], payload: str, measure: PivotMeasure, name: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        regions = batch["region"].to_numpy()
        order = np.argsort(regions)
        members = batch.drop_columns("pivots")
        for start, length in zip(*runs(differs_from_previous(regions[order]))):
            pivots = batch["pivots"][order[start]].values
            rows = order[start : start + length]
            for part in slice_by_weight(
                batch["weight"].to_numpy()[rows], MAX_REGION_WEIGHT // 2
            ):
                chunk = members.take(rows[part])
                yield chunk.append_column(name, measure(chunk[payload], pivots))


def tile_dense_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Split dense regions into tiles that cover all pairs except those within the core.

    Members flagged ``in_core`` are known to be in the same cluster. Core and non-core members are
    hashed into separate blocks, and each non-core block is paired with every block once. The cost
    is linear in the size of a near-duplicate cluster; only non-core members are fully compared.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(F.ceil(2 * total_weight / capacity), F.count_if(condition))

    in_core = F.col("in_core")
    fringe_blocks = F.col("fringe")
    core_blocks = F.col("core")
    block_counts = members.groupBy("region").agg(
        count_blocks(~in_core), count_blocks(in_core)
    )
    joined_df = lookup_join(
        members, block_counts.toDF("region", "fringe", "core"), ["region"]
    ).where(fringe_blocks > 0)
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, fringe_blocks).otherwise(fringe_blocks + core_blocks) - 1,
    )
    block_id = F.when(
        in_core, fringe_blocks + hash_bucket("id", core_blocks)
    ).otherwise(hash_bucket("id", fringe_blocks))
    exploded_df = joined_df.withColumn("own", block_id).withColumn(
        "other", F.explode(paired_blocks)
    )
    region = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    marks = add_replica_mark(F.col("own") == F.col("other"), F.xxhash64(region, "own"))
    tiles = exploded_df.withColumns({"region": region, "marks": marks})
    return tiles.select(*members.columns).drop("in_core")


def add_replica_mark(is_primary: Column, mark: Column) -> Column:
    """Append ``mark`` to the marks of replica rows, leaving primary rows unchanged."""
    return F.when(is_primary, F.col("marks")).otherwise(F.array_append("marks", mark))


def compare_regions(
    members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to buckets of complete regions: one large region or many small ones."""
    num_buckets = bucket_count(
        members, total(members, "weight"), MAX_REGION_WEIGHT // 8
    )
    bucketed_df = members.withColumn("bucket", hash_bucket("region", num_buckets))
    return bucketed_df.groupBy("bucket").applyInArrow(
        lambda table: compare(table), schema
    )


def members_by_region(
    table: pa.Table, sets: Sequence[np.ndarray]
) -> Iterator[list[RegionMember]]:
    """Yield each region's members in id order. ``sets`` holds one set per row of ``table``."""
    regions = table["region"].to_pylist()
    marks = table["marks"].to_pylist()
    order = np.lexsort([table["id"].to_numpy(), regions]).tolist()
    for _, rows in groupby(order, regions.__getitem__):
        yield [RegionMember(row, sets[row], tuple(marks[row])) for row in rows]
