"""Exact Jaccard comparison of the sets in one region of bounded size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from ledgerspark.llm.arrays import (
    differs_from_previous,
    concat_ranges,
    runs,
    slice_by_weight,
)

_SMALL_REGION_SIZE = 12
_BLOCK_CELLS = 2**20
# Items in more than this fraction of the sets are cheaper as dense columns than as posting lists.
_FREQUENT_ITEM_RATIO = 1 / 12

Pairs = tuple[np.ndarray, np.ndarray]
Sets = Sequence[np.ndarray]


class RegionMember(NamedTuple):
    """A set in a region. Pairs with overlapping ``marks`` are compared elsewhere and skipped here."""

    row: int
    items: np.ndarray
    marks: tuple[int, ...]


def as_fraction(threshold: float) -> Fraction:
    """Convert a decimal threshold to a fraction so that borderline pairs compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a similarity threshold lies in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(10**6)


class IncidenceMatrix:
    """A set-item incidence matrix optimized for computing intersection sizes."""

    def __init__(self, sets: Sets) -> None:
        self.sizes = np.array([len(items) for items in sets])
        items = np.concatenate(sets)
        item_order = np.argsort(items)
        self._holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[
            item_order
        ]
        starts, counts = runs(differs_from_previous(items[item_order]))

        is_frequent = (counts > 1) & (counts > _FREQUENT_ITEM_RATIO * len(sets))
        self._matrix = np.zeros((len(sets), is_frequent.sum()), np.float32)
        columns = np.repeat(np.arange(is_frequent.sum()), counts[is_frequent])
        self._matrix[self._holders[np.repeat(is_frequent, counts)], columns] = 1

        is_rare = (counts > 1) & ~is_frequent
        set_ids = self._holders[np.repeat(is_rare, counts)]
        set_order = np.argsort(set_ids)
        self._owners = set_ids[set_order]
        self._list_starts = np.repeat(starts[is_rare], counts[is_rare])[set_order]
        self._list_lengths = np.repeat(counts[is_rare], counts[is_rare])[set_order]

    def row_blocks(self, num_rows: int) -> Iterator[slice]:
        """Split the first ``num_rows`` sets into slices whose intersections use bounded memory."""
        posting_counts = np.bincount(
            self._owners, self._list_lengths, len(self.sizes)
        ).astype(np.int64)
        return slice_by_weight(
            posting_counts[:num_rows] + len(self.sizes), _BLOCK_CELLS
        )

    def intersections(self, rows: slice) -> np.ndarray:
        """Return the intersection size of each set in ``rows`` with every other set."""
        entries = slice(*np.searchsorted(self._owners, [rows.start, rows.stop]))
        lengths = self._list_lengths[entries]
        num_sets = len(self.sizes)
        flat_idx = np.repeat(
            (self._owners[entries].astype(np.int64) - rows.start) * num_sets, lengths
        )
        flat_idx += self._holders[concat_ranges(self._list_starts[entries], lengths)]
        overlaps = np.bincount(
            flat_idx, minlength=(rows.stop - rows.start) * num_sets
        ).reshape(-1, num_sets)
        # float32 represents integers exactly only up to 2**24.
        for start in range(0, self._matrix.shape[1], 2**24):
            columns = self._matrix[:, start : start + 2**24]
            overlaps += (columns[rows] @ columns.T).astype(np.int64)
        return overlaps


def jaccard_distances(pivots: Sets, sets: Sets) -> np.ndarray:
    """Return the Jaccard distance matrix, with one row per pivot and one column per set."""
    overlaps, size_sums = _compute_overlaps(pivots, sets)
    return 1 - overlaps / (size_sums - overlaps)


def similarity_mask(pivots: Sets, sets: Sets, threshold: Fraction) -> np.ndarray:
    """Return a pivot-by-set mask of the pairs whose Jaccard similarity meets the threshold."""
    return _meets_threshold(*_compute_overlaps(pivots, sets), threshold)


def find_similar_pairs(
    members: Sequence[RegionMember], threshold: Fraction
) -> Iterator[Pairs]:
    """Yield blocks of row indices for pairs that meet the threshold and have disjoint ``marks``."""
    compare = (
        _compare_pairwise if len(members) <= _SMALL_REGION_SIZE else _compare_vectorized
    )
    return compare(members, threshold)


def _compute_overlaps(pivots: Sets, sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size and the sum of the set sizes for each (pivot, set) pair."""
    incidence = IncidenceMatrix([*pivots, *sets])
    num_pivots = len(pivots)
    overlaps = incidence.intersections(slice(0, num_pivots))[:, num_pivots:]
    return overlaps, incidence.sizes[:num_pivots, None] + incidence.sizes[num_pivots:]


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _compare_pairwise(
    members: Sequence[RegionMember], threshold: Fraction
) -> Iterator[Pairs]:
    member_sets = [
        (member.row, set(member.items.tolist()), set(member.marks))
        for member in members
    ]
    pairs = [
        (row, other_row)
        for (row, items, marks), (other_row, other_items, other_marks) in combinations(
            member_sets, 2
        )
        if marks.isdisjoint(other_marks)
        and _meets_threshold(
            len(items & other_items), len(items) + len(other_items), threshold
        )
    ]
    if pairs:
        yield tuple(np.array(pairs).T)


def _compare_vectorized(
    members: Sequence[RegionMember], threshold: Fraction
) -> Iterator[Pairs]:
    # Members with the most frequent mark never pair up, so sort them last and skip their rows.
    top_marks = Counter(
        mark for member in members for mark in member.marks
    ).most_common(1)
    mark, num_marked = top_marks[0] if top_marks else (None, 0)
    members = sorted(members, key=lambda member: mark in member.marks)
    if num_marked == len(members):
        return
    rows = np.array([member.row for member in members])
    item_matrix = IncidenceMatrix([member.items for member in members])
    mark_matrix = IncidenceMatrix(
        [np.array(member.marks, np.int64) for member in members]
    )
    for block in item_matrix.row_blocks(len(members) - num_marked):
        size_sums = item_matrix.sizes[block, None] + item_matrix.sizes
        is_match = np.triu(
            _meets_threshold(item_matrix.intersections(block), size_sums, threshold),
            block.start + 1,
        )
        if num_marked:
            is_match &= mark_matrix.intersections(block) == 0
        left, right = np.nonzero(is_match)
        yield rows[block][left], rows[right]
