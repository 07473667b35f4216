"""A hierarchical index for Hamming distance search, based on Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

Adjacent codes in Gray order share most of their leading bits. Each internal node stores the bits
common to all its descendants as a mask and a pattern. A search accumulates the distance top-down,
comparing each bit only at the highest node that fixes it, and prunes a subtree as soon as the
distance exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_PATH_BATCH_SIZE = 1 << 14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index over leaves in Gray order. A leaf is one code, or the summary of a group of codes."""

    def __init__(self, and_bits: np.ndarray, or_bits: np.ndarray):
        """Build the index from the bitwise AND and OR of each leaf's codes."""
        self._levels = []
        while len(and_bits) > _FAN_OUT:
            pattern = and_bits
            fixed_mask = and_bits | ~or_bits
            group_starts = np.arange(0, len(pattern), _FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_mask = np.repeat(and_bits | ~or_bits, _FAN_OUT)[: len(pattern)]
            self._levels.insert(0, (pattern, fixed_mask & ~parent_mask))
        self._levels.insert(0, (and_bits, and_bits | ~or_bits))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and leaf indices of pairs within `max_distance`, in batches of bounded size.

        A pair must also match on every bit set in `exact_match_mask`.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [(0, np.arange(len(queries)), zeros, zeros)]
        while stack:
            depth, query_indices, parents, distances = stack.pop()
            if len(query_indices) > _PATH_BATCH_SIZE:
                for half in (
                    slice(len(query_indices) // 2, None),
                    slice(len(query_indices) // 2),
                ):
                    stack.append(
                        (depth, query_indices[half], parents[half], distances[half])
                    )
            elif depth == len(self._levels):
                yield query_indices, parents
            elif len(query_indices):
                pattern, mask = self._levels[depth]
                nodes = (parents[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
                paths = np.flatnonzero(nodes < len(mask)) // _FAN_OUT
                nodes = nodes[nodes < len(mask)]
                diff_bits = (queries[query_indices[paths]] ^ pattern[nodes]) & mask[
                    nodes
                ]
                new_distances = distances[paths] + np.bitwise_count(diff_bits)
                is_candidate = (new_distances <= max_distance) & (
                    diff_bits & exact_match_mask == 0
                )
                stack.append(
                    (
                        depth + 1,
                        query_indices[paths[is_candidate]],
                        nodes[is_candidate],
                        new_distances[is_candidate],
                    )
                )
