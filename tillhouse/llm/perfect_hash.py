"""A minimal perfect hash with a fingerprint and a count per key.

The hash follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(2017): keys without a collision set a bit in the current level, and colliding keys are rehashed into
a smaller one. A key's slot is its bit's rank (the number of set bits before it), which costs under
four bits per key.
"""

from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def _hash_to_bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(keys[:, 0].view(np.uint64) ^ mix64(keys[:, 1] + level)) % (64 * n_words)
    ).astype(np.int64)


class CountTable:
    """Maps 128-bit keys, given as two signed 64-bit columns, to counts.

    Full keys aren't stored. The second half of each key serves as a fingerprint, so lookups of
    unknown keys have a false positive rate of 1 in 2**64.
    """

    COLUMNS = "level_words array<int>, bits binary, fingerprints binary, counts binary"

    def __init__(
        self, level_words: list[int], bits: bytes, fingerprints: bytes, counts: bytes
    ):
        self.columns = (level_words, bits, fingerprints, counts)
        self._level_words = level_words
        self._words = np.frombuffer(bits, "<u8")
        self._fingerprints = np.frombuffer(fingerprints, "<i8")
        self._counts = np.frombuffer(
            counts, f"<u{len(counts) // len(self._fingerprints) if counts else 1}"
        )

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build a table from distinct keys, storing the counts in the smallest dtype that fits."""
        levels, remaining = [], keys
        while len(remaining):
            n_words = -(-_BITS_PER_KEY * len(remaining) // 64)
            bit_idx = _hash_to_bit_index(remaining, len(levels), n_words)
            has_one_key = np.bincount(bit_idx, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").tobytes())
            remaining = remaining[~has_one_key[bit_idx]]

        level_words = [len(level) // 8 for level in levels]
        bits = b"".join(levels)
        order = np.argsort(cls(level_words, bits, b"", b"").places(keys))
        compact_counts = counts[order].astype(
            np.min_scalar_type(counts.max(initial=0)).newbyteorder("<")
        )
        return cls(
            level_words,
            bits,
            keys[order, 1].astype("<i8").tobytes(),
            compact_counts.tobytes(),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._words))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's unique zero-based slot. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words):
            bit_idx = _hash_to_bit_index(keys[remaining], level, n_words)
            word_idx = word_offset + (bit_idx >> 6)
            bit_mask = 1 << (bit_idx & 63).astype(np.uint64)
            is_set = self._words[word_idx] & bit_mask != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (bit_mask - 1)
            )
            slots[remaining[is_set]] = rank[is_set]
            remaining = remaining[~is_set]
            word_offset += n_words
        return slots

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 for unknown keys."""
        slots = self.places(keys)
        counts = np.zeros(len(keys), np.int64)
        found = np.flatnonzero(slots >= 0)
        found = found[self._fingerprints[slots[found]] == keys[found, 1]]
        counts[found] = self._counts[slots[found]]
        return counts
