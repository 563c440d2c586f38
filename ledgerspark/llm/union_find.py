"""Local and distributed connected components using union-find."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import mix64
from ledgerspark.llm.execution import materialize, materialize_with_total
from ledgerspark.operators.frames import lookup_join

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over ``range(count)``. The root of each set is its smallest member."""

    def __init__(self, count: int) -> None:
        self.roots = np.arange(count)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of edges (``a``, ``b``) with ``component``, its smallest reachable node.

    Each task runs union-find on about ``task_links`` edges, regardless of skew in node degree. The
    resulting trees are contracted to single nodes, and the remaining edges between trees are
    processed recursively. Roots are chosen at random, so even a long chain shrinks by a constant
    factor at each level.
    """
    return _compute_components(edges.select("a", "b"), task_links, level=1)


def _compute_components(edges: DataFrame, task_links: int, level: int) -> DataFrame:
    edges, num_edges = materialize_with_total(edges)
    num_partitions = max(1, math.ceil(num_edges / task_links))
    seed = level if num_partitions > 1 else None
    forests = materialize(
        edges.withColumn("part", F.pmod(F.xxhash64("a", "b"), num_partitions))
        .groupBy("part")
        .applyInArrow(
            lambda partition: _find_local_roots(partition, seed),
            "node long, root long, priority long",
        )
    )
    if num_partitions == 1:
        return forests.select("node", F.col("root").alias("component"))

    trees = materialize(
        forests.groupBy("node").agg(F.min_by("root", "priority").alias("tree"))
    )
    endpoints = lookup_join(forests, trees.toDF("node", "a"), ["node"])
    endpoints = lookup_join(endpoints, trees.toDF("root", "b"), ["root"]).where(
        "a != b"
    )
    contracted_edges = endpoints.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    merged = _compute_components(contracted_edges, task_links, level + 1).toDF(
        "tree", "merged"
    )
    labels = lookup_join(trees, merged, ["tree"]).select(
        "node", F.nvl("merged", "tree").alias("label")
    )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        lookup_join(labels, component_ids, ["label"]).select("node", "component")
    )


def _find_local_roots(edges: pa.Table, seed: int | None) -> pa.Table:
    """Find each node's root: its tree's smallest node, or the lowest-priority one if seeded."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]).astype(
        np.int64
    )
    sort_keys = (
        endpoints
        if seed is None
        else mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
    )
    priorities, first_indices, ranks = np.unique(sort_keys.view(np.int64), True, True)
    sets = UnionFind(len(first_indices))
    nodes = endpoints[first_indices]
    sets.union(*ranks.reshape(2, -1))
    return pa.table(
        {"node": nodes, "root": nodes[sets.roots], "priority": priorities[sets.roots]}
    )
