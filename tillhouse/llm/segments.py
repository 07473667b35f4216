"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower_start: int


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time, using the Ruzzo-Tompa algorithm (1999).

    Only positive elements can start or end a segment, so the inputs are the cumulative sums just before
    and just after each positive element. Returns (first, last, score) per segment, where first and
    last index the positive elements.
    """
    candidates: list[_Candidate] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after)):
        first, prev_idx = last, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower_start
            if prev_idx < 0 or candidates[prev_idx].high >= high:
                break
            to_merge = candidates[prev_idx]
            del candidates[prev_idx:]
            first = to_merge.first
            low = to_merge.low
            prev_idx = to_merge.lower_start
        candidates.append(_Candidate(first, last, low, high, prev_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in candidates
    ]


class ChanceScores(NamedTuple):
    """Null distribution of segment scores, using the extreme-value model of Karlin and Altschul (1990).

    A non-toxic text of n words is expected to contain rate * n * exp(-decay * s) segments that score
    at least s, so its maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> "ChanceScores":
        """Fit the distribution to all segment scores from non-toxic texts totalling `n_words` words.

        One pseudo-observation of score 1 acts as a prior, since in theory log-odds decay at rate 1.
        """
        return cls(
            (len(scores) + 1) / (n_words + 1), (len(scores) + 1) / (scores.sum() + 1)
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return -log(E-value), where the E-value is the expected number of chance segments scoring this high."""
        return self.decay * scores - np.log(self.rate * n_words)
