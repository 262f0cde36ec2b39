"""A double-array trie of byte strings (Aoe, 1989) with vectorized lookup from many start offsets."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Search for free slots only this far back from the end of the arrays, to keep build time linear.
_LOOK_BACK = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` transitions on byte ``b`` to ``base[n] + b`` if ``check[base[n] + b] == n``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie that maps each key to its value. Values must be non-negative."""
        base, check, value = {}, {}, {}
        occupied, max_slot = bytearray(b"\1"), 0
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            keys_by_byte = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    value[node] = values[key]
                else:
                    keys_by_byte[key[depth]].append(key)
            if not keys_by_byte:
                continue

            occupied.extend(bytes(max_slot + 1024 - len(occupied)))
            first_byte, *other_bytes = keys_by_byte
            slot = occupied.index(0, max(first_byte, max_slot - _LOOK_BACK))
            while any(occupied[slot - first_byte + byte] for byte in other_bytes):
                slot = occupied.index(0, slot + 1)
            base[node] = slot - first_byte
            for byte, child_keys in keys_by_byte.items():
                child = base[node] + byte
                occupied[child], check[child], max_slot = 1, node, max(max_slot, child)
                queue.append((child, depth + 1, child_keys))

        def to_array(entries: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(max_slot + 257, fill_value, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_array(base, 0), to_array(check, -1), to_array(value, -1))

    def occurrences(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key that is a prefix of a ``data[start:limit]`` slice."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            depth += 1
            valid = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(valid & (values >= 0))
            matches.append((starts[matched], starts[matched] + depth, values[matched]))
            active = np.flatnonzero(valid & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))
