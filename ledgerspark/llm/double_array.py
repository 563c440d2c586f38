"""A double-array trie (Aoe, 1989) with prefix search vectorized over buffer positions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ALPHABET_SIZE = 256
_EMPTY = -1


class Matches(NamedTuple):
    """Keys matched in a buffer, each spanning ``data[start:stop]`` and mapped to ``value``."""

    start: np.ndarray
    stop: np.ndarray
    value: np.ndarray


class DoubleArrayTrie:
    """A trie that maps non-empty byte strings to non-negative integers.

    State s transitions to ``base[s] + c`` on byte c if ``check[base[s] + c] == s``.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        bases, parents, values = {}, {}, {}
        occupied = bytearray(b"\1" * _ALPHABET_SIZE)
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                bases[state] = _allocate_slots(occupied, list(children))
            for byte, child_keys in children.items():
                parents[bases[state] + byte] = state
                stack.append((bases[state] + byte, depth + 1, child_keys))
        size = len(occupied) + _ALPHABET_SIZE
        self.base = _to_dense_array(bases, size, 0)
        self.check = _to_dense_array(parents, size, _EMPTY)
        self.value = _to_dense_array(values, size, _EMPTY)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Matches:
        """Find all keys that are a prefix of each ``data[start:limit]``, shortest first."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        states = np.zeros(len(starts), np.int32)
        stops = starts
        while len(starts):
            next_states = self.base[states] + data.take(stops, mode="clip")
            active = np.flatnonzero(
                (self.check[next_states] == states) & (stops < limits)
            )
            starts = starts[active]
            stops = stops[active] + 1
            limits = limits[active]
            states = next_states[active]
            values = self.value[states]
            terminal = np.flatnonzero(values != _EMPTY)
            matches.append((starts[terminal], stops[terminal], values[terminal]))
        return Matches(*map(np.concatenate, zip(*matches)))


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Reserve slots for the ascending ``labels`` at the lowest base that fits; return the base."""
    occupied += bytes(max(0, occupied.rfind(1) + 2 * _ALPHABET_SIZE - len(occupied)))
    slot = occupied.find(0)
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    for label in labels:
        occupied[slot - labels[0] + label] = 1
    return slot - labels[0]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    dense = np.full(size, default, np.int32)
    dense[list(entries)] = list(entries.values())
    return dense
