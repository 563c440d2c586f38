"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np

from ledgerspark.llm.union_find import UnionFind

_NEAR_CAPACITY_RATIO = 0.98


def partition(sizes: np.ndarray, num_subsets: int) -> np.ndarray:
    """Return a subset index per item, balancing sums across at most ``num_subsets`` subsets.

    Each item starts as its own partial partition. The two with the largest imbalance are merged
    until one remains, pairing the largest subset of one with the smallest of the other, and so on.
    Empty subsets are not stored, so the cost of a merge is bounded by its smaller side.
    """
    # Heap entries are (negated imbalance, tie-breaker, max sum, heap of (sum, representative)).
    partials = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes.tolist())
    ]
    heapify(partials)
    merged_pairs = []
    while len(partials) > 1:
        _, tie_breaker, max_load, subsets = heappop(partials)
        _, _, other_max_load, other_subsets = heappop(partials)
        max_load = max(max_load, other_max_load)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        merges = range(len(subsets) + len(other_subsets) - num_subsets)
        left = [heappop(subsets) for _ in merges]
        right = [heappop(other_subsets) for _ in merges]
        for (load, item), (other_load, other_item) in zip(left, reversed(right)):
            merged_pairs.append((item, other_item))
            other_subsets.append((load + other_load, item))
            max_load = max(max_load, load + other_load)
        for subset in other_subsets:
            heappush(subsets, subset)
        min_load = subsets[0][0] if len(subsets) == num_subsets else 0
        heappush(partials, (min_load - max_load, tie_breaker, max_load, subsets))
    union_find = UnionFind(len(sizes))
    union_find.union(*np.array(merged_pairs, np.int64).reshape(-1, 2).T)
    return np.unique(union_find.roots, return_inverse=True)[1]


def pack_into_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack items into windows of size ``capacity`` and return each item's window index.

    Sizes must be between 1 and ``capacity``. Packing starts with the fewest windows that could
    hold the total. If any overflow, enough windows are added for the excess and the items are
    partitioned again. Windows that are nearly full and within capacity are left unchanged.
    """
    window_ids = np.empty(len(sizes), np.int64)
    num_finalized = 0
    pending = np.arange(len(sizes))
    num_windows = -(-sizes.sum() // capacity)
    while len(pending):
        subset_ids = partition(sizes[pending], num_windows - num_finalized)
        loads = np.bincount(subset_ids, sizes[pending])
        excess = int(np.maximum(loads - capacity, 0).sum())
        is_final = (loads <= capacity) & (
            loads >= (_NEAR_CAPACITY_RATIO * capacity if excess else 0)
        )
        window_ids[pending] = num_finalized + np.cumsum(is_final)[subset_ids] - 1
        pending = pending[~is_final[subset_ids]]
        num_finalized = num_finalized + is_final.sum()
        num_windows += -(-excess // capacity)
    return window_ids
