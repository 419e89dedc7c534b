"""A byte-level double-array trie (Aoe 1989) with vectorised matching from many text positions at once."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ROOT = 0
NONE = -1
# End-of-text sentinel. It is outside the byte range, so no key can match across it.
END = 256
ALPHABET_SIZE = END + 1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node ``n`` transitions on byte ``b`` to ``m = base[n] + b`` if ``check[m] == n``. Terminal nodes hold values."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        bases, parents, terminals = {}, {}, {}
        occupied = bytearray([1]) * ALPHABET_SIZE
        search_start = ALPHABET_SIZE
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminals[node], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # A single child fits any free slot. Multiple children rarely fit before the last multi-child base.
            bases[node] = _place(
                occupied,
                list(children),
                ALPHABET_SIZE if len(children) == 1 else search_start,
            )
            if len(children) > 1:
                search_start = bases[node]
            for byte, group in children.items():
                parents[bases[node] + byte] = node
                queue.append((bases[node] + byte, depth + 1, group))
        size = len(occupied) + ALPHABET_SIZE
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(parents, size, NONE),
            _to_dense_array(terminals, size, NONE),
        )

    def matches(self, texts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat start indices and values of matching key prefixes of length 1, 2, ...

        The value is NONE unless the prefix is a complete key. Each text is a column of bytes followed by at least
        one END.
        """
        symbols = texts.ravel()
        starts = np.flatnonzero(self.check.take(self.base[ROOT] + symbols) == ROOT)
        nodes = self.base[ROOT] + symbols.take(starts)
        while len(starts):
            yield starts, self.value.take(nodes)
            symbols = symbols[texts.shape[1] :]
            next_nodes = self.base.take(nodes) + symbols.take(starts)
            active_idx = np.flatnonzero(self.check.take(next_nodes) == nodes)
            starts = starts.take(active_idx)
            nodes = next_nodes.take(active_idx)


def _place(occupied: bytearray, labels: list[int], start: int) -> int:
    """Allocate slots for the sorted labels by first-fit search from ``start``, and return their base offset."""
    slot = start - 1
    while True:
        slot = occupied.find(0, slot + 1)
        slot = len(occupied) if slot < 0 else slot
        occupied.extend(bytes(max(0, slot + ALPHABET_SIZE - len(occupied))))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            for label in labels:
                occupied[base + label] = 1
            return base


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int64)
    array[list(entries)] = list(entries.values())
    return array
