"""Toxicity log-odds of words and word stems, estimated from labelled documents."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tillhouse.llm.arrays import mix64, find_run_boundaries
from tillhouse.llm.segments import find_maximal_segments
from tillhouse.llm.tasks import map_chunks
from tillhouse.llm.words import Words

FOLDS = 4

# A term is a whole word or a stem (a byte prefix). The zero-length stem gives the total word count.
_WHOLE_WORD = 9
_STEM_SIZES = (8, 7, 6, 5, 4)
_ANY_WORD = 0
_PRIOR_COUNT = 2.0
_MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 25.0
_MIN_TOXIC_COUNT = 3
_PREFILTER_BITS = 20
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(FOLDS) for label in ("clean", "toxic")
]


def _hash_stems(prefixes: np.ndarray, size: int) -> np.ndarray:
    return mix64((prefixes & 256**size - 1) + (size << 56))


class Segments(NamedTuple):
    """Ordered segments of a batch of texts, as parallel arrays of text index, word range and score."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Sorted toxic terms with their log-odds, and a negative background score for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    @classmethod
    def from_counts(
        cls,
        sizes: np.ndarray,
        words: np.ndarray,
        prefixes: np.ndarray,
        counts: np.ndarray,
    ) -> "Lexicon":
        """Build a lexicon from per-term clean and toxic counts.

        Counts are smoothed with a Dirichlet prior that follows the corpus class proportions. A stem's
        counts exclude words already covered by longer toxic terms. If several toxic terms share a stem,
        each adds one pseudocount to it, as unseen variants are then likely. Terms with low log-odds, or
        that aren't significant given the number of terms tested, are pooled into the background.
        """
        totals = counts[sizes == _ANY_WORD].sum(axis=0) + 1
        class_priors = totals / totals.sum()
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
        is_significant = (
            2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
            >= _MIN_G_STATISTIC
        )

        terms = words.copy()
        residual_counts = counts.copy()
        log_odds = np.zeros(len(counts))
        parent_stem = np.arange(len(counts))
        for size in (_WHOLE_WORD, *_STEM_SIZES):
            current_idx = np.flatnonzero(is_significant & (sizes == size))
            longer_idx = np.flatnonzero(log_odds >= _MIN_LOG_ODDS)
            child_counts = np.zeros_like(counts)
            if size != _WHOLE_WORD:
                terms[current_idx] = _hash_stems(prefixes[current_idx], size)
                index_by_hash = dict(zip(terms[current_idx].tolist(), current_idx))
                for term, stem in zip(
                    longer_idx,
                    map(
                        index_by_hash.get,
                        _hash_stems(prefixes[longer_idx], size).tolist(),
                    ),
                ):
                    if stem is not None:
                        residual_counts[stem] -= residual_counts[term]
                        if (
                            parent_stem[term] == term
                            or log_odds[parent_stem[term]] < _MIN_LOG_ODDS
                        ):
                            parent_stem[term] = stem
                            child_counts[stem, 1] += 1
            rates = (
                (residual_counts + child_counts * (child_counts > 1))[current_idx]
                + _PRIOR_COUNT * class_priors
            ) / totals
            log_odds[current_idx] = np.log(rates[:, 1] / rates[:, 0])

        toxic_idx = np.flatnonzero(log_odds >= _MIN_LOG_ODDS)
        toxic_idx = toxic_idx[np.argsort(terms[toxic_idx])]
        return cls(
            terms[toxic_idx],
            log_odds[toxic_idx],
            np.log1p(-max(residual_counts[toxic_idx, 1].sum(), 0.5) / totals[1]),
        )

    @cached_property
    def _screen(self) -> np.ndarray:
        """Prefilter on the leading bits of the term hashes. Avoids a binary search for nearly all words."""
        return (
            np.bincount(
                (self.terms >> 64 - _PREFILTER_BITS).view(np.int64),
                minlength=1 << _PREFILTER_BITS,
            )
            > 0
        )

    def _word_scores(self, words: Words) -> np.ndarray:
        """Score each word by its longest matching term, falling back to the background score."""
        scores = np.full(words.bounds[-1], self.background)
        for terms in (
            *(_hash_stems(words.prefixes, size) for size in reversed(_STEM_SIZES)),
            words.hashes(),
        ):
            candidates = np.flatnonzero(
                self._screen.take((terms >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            term_idx = np.searchsorted(self.terms[:-1], terms[candidates])
            is_match = self.terms[term_idx] == terms[candidates]
            scores[candidates[is_match]] = self.log_odds[term_idx[is_match]]
        return scores

    def segments(self, words: Words) -> Segments:
        """Return all maximal scoring segments of each text."""
        scores = self._word_scores(words)
        hits = np.flatnonzero(scores > 0)
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        rows = []
        for first_hit, end_hit in pairwise(find_run_boundaries(text_indices)):
            text_idx = text_indices[first_hit]
            text_hits = hits[first_hit:end_hit]
            word_positions = text_hits - words.bounds[text_idx]
            cumulative = np.cumsum(scores[text_hits]) + self.background * (
                word_positions - np.arange(len(text_hits))
            )
            for first, last, score in find_maximal_segments(
                (cumulative - scores[text_hits]).tolist(), cumulative.tolist()
            ):
                rows.append(
                    (text_idx, word_positions[first], word_positions[last] + 1, score)
                )
        *positions, score = np.array(rows, np.float64).reshape(-1, 4).T.copy()
        return Segments(*(column.astype(np.int64) for column in positions), score)


def _count_words(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Compute each word's document frequency by fold and label."""
    words = Words.folded(chunk["text"])
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(chunk.num_rows), words.counts)
    _, deduped_idx = np.unique(hashes + text_indices.view(np.uint64), return_index=True)
    column_idx = (
        2 * chunk["fold"].to_numpy() + chunk["toxic"].to_numpy(zero_copy_only=False)
    )[text_indices[deduped_idx]]
    unique_hashes, first_idx, inverse = np.unique(
        hashes[deduped_idx], return_index=True, return_inverse=True
    )
    counts = np.bincount(
        column_idx * len(unique_hashes) + inverse,
        minlength=len(_COUNT_COLUMNS) * len(unique_hashes),
    )
    return [
        unique_hashes.view(np.int64),
        words.prefixes[deduped_idx[first_idx]].view(np.int64),
        *np.split(counts, len(_COUNT_COLUMNS)),
    ]


def learn_lexicons(
    training: DataFrame, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on all (fold, toxic, text) rows, plus one per fold with that fold held out."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    clean_count = sum(map(col, _COUNT_COLUMNS[0::2]))
    toxic_count = sum(map(col, _COUNT_COLUMNS[1::2]))
    top_terms = (
        map_chunks(
            training,
            _count_words,
            ", ".join(f"{name} long" for name in ["word", "prefix", *_COUNT_COLUMNS]),
        )
        .groupBy("word", "prefix")
        .agg(*sums)
        .withColumn("size", explode(lit([_WHOLE_WORD, *_STEM_SIZES, _ANY_WORD])))
        .groupBy(
            "size",
            expr(f"IF(size = {_WHOLE_WORD}, word, 0)").alias("word"),
            expr("IF(size < 8, prefix & (shiftleft(1L, 8 * size) - 1), prefix)").alias(
                "prefix"
            ),
        )
        .agg(*sums)
        .filter(toxic_count >= _MIN_TOXIC_COUNT)
        .orderBy(
            col("size") != _ANY_WORD,
            (clean_count + _PRIOR_COUNT) / toxic_count,
            "size",
            "word",
            "prefix",
        )
        .limit(max_terms + 1)
        .toArrow()
    )
    term_columns = [
        top_terms["size"].to_numpy(),
        *(top_terms[name].to_numpy().view(np.uint64) for name in ("word", "prefix")),
    ]
    counts = np.column_stack(
        [top_terms[name].to_numpy() for name in _COUNT_COLUMNS]
    ).reshape(-1, FOLDS, 2)
    total_counts = counts.sum(axis=1)
    fold_lexicons = [
        Lexicon.from_counts(*term_columns, total_counts - counts[:, fold])
        for fold in range(FOLDS)
    ]
    return Lexicon.from_counts(*term_columns, total_counts), fold_lexicons
