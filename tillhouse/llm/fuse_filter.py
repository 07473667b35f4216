"""A static binary fuse filter, based on Graf and Lemire, "Binary Fuse Filters" (2022).

It uses just over nine bits per key, has no false negatives, and has a false positive
rate of 1/256.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import mix64

_ARITY = 3


def _hash_keys(
    keys: np.ndarray, seed: int, segment_bits: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's three cell indices, which lie in consecutive segments, and its fingerprint."""
    primary_hash = mix64(mix64(keys) + seed)
    secondary_hash = mix64(primary_hash)
    segment = (primary_hash >> 8) % ((n_cells >> segment_bits) - _ARITY + 1)
    offset_mask = (1 << segment_bits) - 1
    cells = [
        (segment + step) << segment_bits | (secondary_hash >> 20 * step) & offset_mask
        for step in range(_ARITY)
    ]
    return np.array(cells, np.int64), primary_hash.astype(np.uint8)


def _peel(cells: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that occupy singleton cells. Return each round's key indices and cells."""
    key_counts = np.bincount(cells.ravel(), minlength=n_cells)
    key_index_sums = np.zeros(n_cells, np.int64)
    np.add.at(key_index_sums, cells.ravel(), np.tile(np.arange(cells.shape[1]), _ARITY))
    rounds = []
    singletons = np.flatnonzero(key_counts == 1)
    while len(singletons):
        key_indices, first_indices = np.unique(
            key_index_sums[singletons], return_index=True
        )
        rounds.append((key_indices, singletons[first_indices]))
        updated_cells = cells[:, key_indices].ravel()
        np.subtract.at(key_counts, updated_cells, 1)
        np.subtract.at(key_index_sums, updated_cells, np.tile(key_indices, _ARITY))
        singletons = updated_cells[key_counts[updated_cells] == 1]
    return rounds


class FuseFilter(NamedTuple):
    """An approximate membership filter in which each member's three cells XOR to its fingerprint."""

    seed: int
    segment_bits: int
    table: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys. Duplicate keys are allowed."""
        keys = np.unique(keys)
        # Segment length and capacity follow the paper's formulas for arity 3.
        size = max(len(keys), 2)
        segment_bits = min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        n_cells = max(math.ceil(capacity / 2**segment_bits), _ARITY) << segment_bits

        for seed in count():
            cells, fingerprints = _hash_keys(keys, seed, segment_bits, n_cells)
            rounds = _peel(cells, n_cells)
            if sum(len(peeled) for peeled, _ in rounds) == len(keys):
                break
            n_cells += 1 << segment_bits

        table = np.zeros(n_cells, np.uint8)
        for peeled, assigned_cells in reversed(rounds):
            table[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                table[cells[:, peeled]]
            )
        return cls(seed, segment_bits, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not members."""
        cells, fingerprints = _hash_keys(
            keys, self.seed, self.segment_bits, len(self.table)
        )
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.table, np.uint8)[cells])
            == fingerprints
        )
