"""Local and distributed Voronoi partitioning of sets by Jaccard distance.

Each set's primary cell is that of its nearest pivot. Let x be assigned to pivot p, y to a later
pivot q, and d(x, y) <= r. By the triangle inequality d(x, q) <= d(y, q) + r <= d(y, p) + r <=
d(x, p) + 2r. So all matches of x are found if it is also replicated to each later cell whose pivot
is at most 2r farther away than its own (the window). The replicas in a cell share a mark.

Most sets in a corpus have almost no overlap with any pivot and would fall in every window. They
are assigned to a final outlier cell, whose virtual pivot is equidistant from all sets.

An oversized region that its pivots cannot split is a dense cluster. Any two sets within r/2 of its
centre are within r of each other, so this core is linked without pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import RaggedArray
from ledgerspark.llm.execution import LookupTable, materialize
from ledgerspark.llm.overlap import (
    RegionMember,
    Pairs,
    jaccard_distances,
    find_similar_pairs,
    similarity_mask,
)
from ledgerspark.llm.regions import (
    NUM_PIVOTS,
    with_pivot_measure,
    split_by_region_size,
    add_replica_mark,
    tile_dense_regions,
)
from ledgerspark.operators.frames import union_all

MAX_LEAF_SIZE = 32
# A split is accepted only if it leaves at most this fraction of a region's pairs to compare.
_MAX_SPLIT_PAIR_RATIO = 0.9
_EPSILON = 1e-9
# Task-local marks count up from here to avoid colliding with the ids used as marks.
_LOCAL_MARK_BASE = -(2**62)


class SplitResult(NamedTuple):
    """The ``members`` of task-sized regions, and of dense ``cores`` under their original region."""

    members: DataFrame
    cores: DataFrame


def cells(
    sets: Sequence[np.ndarray], candidates: Sequence[np.ndarray], radius: float
) -> np.ndarray:
    """Return each set's cell membership mask. Its first cell is primary; the rest hold replicas."""
    distances = jaccard_distances(candidates, [*candidates, *sets])
    outlier_distance = 0.99 - 2 * radius
    # Skip candidates close to an existing pivot, since they would only duplicate its cell.
    pivots: list[int] = []
    for candidate in range(len(candidates)):
        if all(distances[candidate, pivots] > outlier_distance):
            pivots.append(candidate)

    pivot_dists = np.vstack(
        [distances[pivots, len(candidates) :], np.full(len(sets), outlier_distance)]
    ).T
    # The distance to the virtual pivot is constant, which halves its window.
    windows = np.append(np.full(len(pivots), 2 * radius), radius) + _EPSILON
    in_window = pivot_dists - pivot_dists.min(axis=1, keepdims=True) <= windows
    return in_window & (
        np.arange(len(windows)) >= pivot_dists.argmin(axis=1, keepdims=True)
    )


def join_region(
    members: Sequence[RegionMember], threshold: Fraction, depth: int = 0
) -> Iterator[Pairs]:
    """Recursively split a task-sized region and yield its similar pairs without duplicates."""
    if len(members) > MAX_LEAF_SIZE:
        sets = [member.items for member in members]
        pivot_indices = np.random.default_rng(depth).choice(
            len(sets), NUM_PIVOTS, replace=False
        )
        membership = cells(
            sets, [sets[index] for index in pivot_indices], float(1 - threshold)
        )
        if (membership.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_PAIR_RATIO * len(
            members
        ) ** 2:
            primary_cells = membership.argmax(axis=1)
            for cell, in_cell in enumerate(membership.T):
                cell_members = [
                    (
                        members[index]
                        if primary_cells[index] == cell
                        else _mark_as_replica(members[index], depth)
                    )
                    for index in np.flatnonzero(in_cell)
                ]
                yield from join_region(cell_members, threshold, depth + 1)
            return
    yield from find_similar_pairs(members, threshold)


def _mark_as_replica(member: RegionMember, depth: int) -> RegionMember:
    return member._replace(marks=(*member.marks, _LOCAL_MARK_BASE + depth))


def split_regions(
    members: DataFrame, threshold: Fraction, capacity: int
) -> SplitResult:
    """Iteratively split regions by their members' ``shingles`` until each fits in a task."""
    assign_cells = partial(_assign_cells, radius=float(1 - threshold))
    finished, dense = [], []
    while True:
        within_capacity, oversized = split_by_region_size(members, capacity)
        finished.append(within_capacity)
        if oversized is None:
            break
        assigned = with_pivot_measure(
            oversized, "shingles", assign_cells, "cells", "array<long>"
        )
        evaluated = LookupTable(_evaluate_splits(assigned), "region").join_to(
            assigned, "inner"
        )
        dense.append(evaluated.where("NOT divided").drop("divided", "cells"))
        members = materialize(
            _explode_cells(evaluated.where("divided").drop("divided"))
        )
    if not dense:
        return SplitResult(members, members.limit(0))
    clusters = _flag_core_members(union_all(dense), threshold)
    # Skip cores with replica marks, since their pairs are found in another region.
    cores = clusters.where(F.col("in_core") & (F.size("marks") == 0))
    return SplitResult(
        union_all([*finished, tile_dense_regions(clusters, capacity)]), cores
    )


def unpack_sets(packed: pa.Array) -> list[np.ndarray]:
    """Unpack a binary column into arrays of 64-bit hashes."""
    data, offsets = RaggedArray.of_bytes(packed)
    return RaggedArray(data.view(np.uint64), offsets // 8).split()


def _assign_cells(packed: pa.Array, pivots: pa.Array, radius: float) -> pa.Array:
    membership = cells(unpack_sets(packed), unpack_sets(pivots), radius)
    return RaggedArray.of_lengths(
        np.nonzero(membership)[1].copy(), membership.sum(axis=1)
    ).to_lists()


def _flag_core_members(clusters: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``in_core``: whether a member is near the centre and has the most common marks there."""
    is_central = partial(_is_near_centre, threshold=threshold)
    flagged = with_pivot_measure(clusters, "shingles", is_central, "in_core", "boolean")
    mark_counts = flagged.where("in_core").groupBy("region", "marks").count()
    top_marks = mark_counts.groupBy("region").agg(
        F.max(F.struct("count", "marks"))["marks"].alias("usual")
    )
    joined = LookupTable(top_marks, "region", 64 + 8 * F.size("usual")).join_to(
        flagged, "left"
    )
    return joined.withColumn("in_core", F.expr("in_core AND marks = usual")).drop(
        "usual"
    )


def _is_near_centre(
    packed: pa.Array, pivots: pa.Array, threshold: Fraction
) -> pa.Array:
    """Flag sets near the cluster centre, defined as the items found in a majority of pivots."""
    items, pivot_counts = np.unique(
        np.concatenate(unpack_sets(pivots)), return_counts=True
    )
    centre = items[2 * pivot_counts > len(pivots)]
    return pa.array(
        similarity_mask([centre], unpack_sets(packed), (1 + threshold) / 2)[0]
    )


def _evaluate_splits(assigned: DataFrame) -> DataFrame:
    """Check whether splitting each region into cells sufficiently reduces its pair count."""
    exploded = assigned.select("region", F.posexplode("cells").alias("visit", "cell"))
    cell_sizes = exploded.groupBy("region", "cell").agg(
        F.count("*").alias("entered"), F.count_if(F.col("visit") == 0).alias("at_home")
    )
    should_split = F.sum(F.pow("entered", 2)) <= _MAX_SPLIT_PAIR_RATIO * F.pow(
        F.sum("at_home"), 2
    )
    return cell_sizes.groupBy("region").agg(should_split.alias("divided"))


def _explode_cells(assigned: DataFrame) -> DataFrame:
    exploded = assigned.select("*", F.posexplode("cells").alias("visit", "cell"))
    region = F.xxhash64("region", "cell")
    marks = add_replica_mark(F.col("visit") == 0, region)
    return exploded.withColumns({"region": region, "marks": marks}).drop(
        "cells", "visit", "cell"
    )
