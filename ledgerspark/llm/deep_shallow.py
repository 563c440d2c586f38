"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the suffixes assigned to a task.

Suffixes are bucketed by their first 64-bit word and sorted by multikey quicksort up to a shallow
depth. Groups that are still tied share a long prefix and are sorted with blind tries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerspark.llm.arrays import (
    WORD_BYTES,
    Uint64Reader,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

SHALLOW_DEPTH = 32
_END = -1


class SuffixArray(NamedTuple):
    """Suffix indices in byte order, with a mask of those that differ from their predecessor."""

    order: np.ndarray
    is_new: np.ndarray


class BlindTrie:
    """A Patricia trie that stores only the depths at which its keys branch.

    Insertion follows the branching bytes, skipping those in between, then does one full comparison
    against the leaf it reaches. Leaves are byte strings, and internal nodes are
    ``(depth, children)`` tuples with the children keyed by byte.
    """

    def __init__(self, first_key: bytes) -> None:
        self._top: dict = {_END: first_key}

    def insert(self, key: bytes) -> None:
        """Insert ``key`` if it is not already present."""
        node, length = self._top[_END], len(key)
        while type(node) is tuple:
            depth, children = node
            node = children.get(key[depth] if depth < length else _END)
            if node is None:
                node = next(iter(children.values()))
        if node == key:
            return
        lcp = _common_prefix_length(key, node)
        siblings, byte = self._top, _END
        while type(child := siblings[byte]) is tuple and child[0] < lcp:
            siblings, byte = child[1], key[child[0]]
        if type(child) is not tuple or child[0] > lcp:
            child = siblings[byte] = (
                lcp,
                {node[lcp] if lcp < len(node) else _END: child},
            )
        child[1][key[lcp] if lcp < length else _END] = key

    def __iter__(self) -> Iterator[bytes]:
        """Yield the distinct keys in sorted order."""
        stack = [self._top[_END]]
        while stack:
            node = stack.pop()
            if type(node) is tuple:
                stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node


class SuffixSorter:
    """Sorter for selected suffixes of a buffer, each truncated to its own length."""

    def __init__(self, data: np.ndarray, shallow_depth: int = SHALLOW_DEPTH) -> None:
        self._bytes = data.tobytes()
        self._words = Uint64Reader(data)
        self._shallow_depth = shallow_depth

    def sort(self, starts: np.ndarray, lengths: np.ndarray) -> SuffixArray:
        """Return the sort order of the slices ``data[start:start + length]``."""
        first_words = self._word(starts, lengths, 0)
        order = np.argsort(first_words)
        suffixes = SuffixArray(order, differs_from_previous(first_words[order]))
        self._multikey_quicksort(suffixes, starts, lengths)
        self._sort_deep_groups(suffixes, starts, lengths)
        return suffixes

    def _word(
        self, starts: np.ndarray, lengths: np.ndarray, depth: np.ndarray | int
    ) -> np.ndarray:
        return self._words.read(starts + depth, lengths - depth).byteswap()

    def _multikey_quicksort(
        self, suffixes: SuffixArray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Partition all unsorted groups at once around pivot words; ties move to the next word."""
        group_starts, sizes = runs(suffixes.is_new)
        depths = np.full(len(group_starts), WORD_BYTES)
        while (active := (sizes > 1) & (depths < self._shallow_depth)).any():
            group_starts = group_starts[active]
            sizes = sizes[active]
            depths = depths[active]
            idx = concat_ranges(group_starts, sizes)
            groups = np.repeat(np.arange(len(sizes)), sizes)
            suffix_ids = suffixes.order[idx]
            words = self._word(starts[suffix_ids], lengths[suffix_ids], depths[groups])

            bounds = lengths_to_offsets(sizes)
            lo = words[bounds[:-1]]
            mid = words[bounds[:-1] + sizes // 2]
            hi = words[bounds[1:] - 1]
            pivots = np.clip(mid, np.minimum(lo, hi), np.maximum(lo, hi))[groups]
            partition_ids = 3 * groups + (words >= pivots) + (words > pivots)
            suffixes.order[idx] = suffix_ids[np.argsort(partition_ids, kind="stable")]

            counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
            group_starts = (
                group_starts[:, None] + counts.cumsum(axis=1) - counts
            ).ravel()
            depths = (depths[:, None] + [0, WORD_BYTES, 0]).ravel()
            sizes = counts.ravel()
            suffixes.is_new[group_starts[sizes > 0]] = True

    def _sort_deep_groups(
        self, suffixes: SuffixArray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Sort each tied group with a blind trie, inserting each run of duplicates only once."""
        group_starts, sizes = runs(suffixes.is_new)
        idx = concat_ranges(group_starts[sizes > 1], sizes[sizes > 1])
        suffix_ids = suffixes.order[idx]
        is_group_start = suffixes.is_new[idx]
        starts = starts[suffix_ids]
        lengths = lengths[suffix_ids]
        is_run_start = is_group_start | differs_from_previous(lengths)
        for depth in range(self._shallow_depth, lengths.max(initial=0), WORD_BYTES):
            is_run_start |= differs_from_previous(self._word(starts, lengths, depth))

        run_starts, run_lengths = runs(is_run_start)
        sort_keys = np.arange(len(run_starts))
        first_runs, run_counts = runs(is_group_start[run_starts])
        needs_sort = run_counts > 1
        trie_runs = concat_ranges(first_runs[needs_sort], run_counts[needs_sort])
        ranks = self._trie_ranks(
            starts[run_starts[trie_runs]],
            lengths[run_starts[trie_runs]],
            run_counts[needs_sort],
        )
        sort_keys[trie_runs] = (
            np.repeat(first_runs[needs_sort], run_counts[needs_sort]) + ranks
        )

        sort_keys = np.repeat(sort_keys, run_lengths)
        order = np.argsort(sort_keys, kind="stable")
        suffixes.order[idx] = suffix_ids[order]
        suffixes.is_new[idx] = differs_from_previous(sort_keys[order])

    def _trie_ranks(
        self, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's dense rank within its group. Groups are stored contiguously."""
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        ranks = []
        for size in sizes.tolist():
            keys = [
                self._bytes[start:stop] for _, (start, stop) in zip(range(size), spans)
            ]
            first_key, *other_keys = dict.fromkeys(keys)
            trie = BlindTrie(first_key)
            for key in other_keys:
                trie.insert(key)
            ranks += map({key: rank for rank, key in enumerate(trie)}.get, keys)
        return np.array(ranks, np.int64)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
