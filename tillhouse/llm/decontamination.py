"""Detect verbatim and paraphrased benchmark items in a corpus.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent
semantic space. Because similarity depends on the surrounding words, each item's n-grams are also
matched exactly. Candidates from either method are verified at the word level, ignoring case and
punctuation, by their longest common subsequence (LCS) with the item. A shorter match suffices if it is
contiguous or accompanied by the item's answer. The benchmark is broadcast to avoid shuffling corpus text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.documents import (
    select_id_and_text,
    text_hash,
    sanitize_text,
    restore_null_ids,
    exclude_documents,
)
from tillhouse.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    Vocabulary,
    fit_latent_space,
)
from tillhouse.llm.storage import materialize_to_scratch
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    chunks,
    map_partitions,
)
from tillhouse.operators.frames import create_local_dataframe, union_all
from tillhouse.operators.joins import lookup_join

_COMPARISON_WINDOW_WORDS = 2 * PASSAGE_WORDS
_LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, overlap double, answer_found boolean, cosine double, start long"


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection settings. Long items are compared in 64-word windows, and a match in any window is a leak.

    rank                number of dimensions in the latent space
    min_cosine          minimum cosine similarity for a candidate pair; scaled down for items under 16 words.
                        Pairs sharing an n-gram of min_item_words or quoted_words words are always candidates
    min_overlap         minimum fraction of the window's words that must appear in order
    answered_overlap    minimum fraction when the answer also appears
    min_shared_words    minimum number of words that must appear in order; shorter items must match in full
    min_weight          minimum fraction of the window's IDF weight that must appear, as common words match by chance
    quoted_words        number of consecutive matching words that counts as a leak regardless of overlap
    min_item_words      shorter items never match, as their matches are indistinguishable from chance
    closing_words       number of trailing words of an item to use when its answer is missing
    block_bytes         approximate size of each benchmark block that is broadcast and searched
    """

    rank: int = 128
    min_cosine: float = 0.55
    min_overlap: float = 0.6
    answered_overlap: float = 0.4
    min_shared_words: int = 10
    min_weight: float = 0.4
    quoted_words: int = 13
    min_item_words: int = 5
    closing_words: int = 5
    block_bytes: int = 512 << 10


def build_word_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each distinct word to a bitmask of its positions."""
    masks = defaultdict(int)
    for position, word in enumerate(words):
        masks[word] |= 1 << position
    return dict(masks)


def lcs_length(masks: dict[int, int], words: Sequence[int]) -> int:
    """Return the length of the longest common subsequence of `words` and the sequence encoded by `masks`.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): a zero bit marks an increment in the DP row.
    """
    row = -1
    for mask in filter(None, map(masks.get, words)):
        matched = row & mask
        row = (row + matched) | (row - matched)
    return (~row).bit_count()


def has_common_ngram(masks: dict[int, int], words: Sequence[int], length: int) -> bool:
    """Return whether `words` shares an n-gram of `length` words with the sequence in `masks` (at most 64 words)."""
    positions = np.fromiter(map(masks.get, words, repeat(0)), np.uint64, len(words))
    ngram_length = 1
    while ngram_length < length and positions.any():
        step = min(ngram_length, length - ngram_length)
        positions = positions[:-step] & (positions[step:] >> step)
        ngram_length += step
    return bool(positions.any())


class _MatchTarget(NamedTuple):
    """The comparison window for a benchmark passage. The window starts `lead` words before the passage."""

    item_id: int | None
    masks: dict[int, int]
    n_words: int
    lead: int
    answer: bytes


class _NgramIndex:
    """An inverted index from hashed n-grams of `length` words to the benchmark passages they start in."""

    def __init__(self, item_passages: Passages, length: int):
        hashes, item_indices, positions = item_passages.runs(length)
        self._length = length
        self._runs = Vocabulary(hashes)
        ngram_ids, self._asked = np.unique(
            [
                self._runs.columns(hashes),
                item_passages.holding(item_indices, positions),
            ],
            axis=1,
        )
        self._bounds = np.searchsorted(ngram_ids, np.arange(self._runs.unknown + 1))

    def find(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting passage and n-gram id of every indexed n-gram in the texts, in text order."""
        hashes, text_indices, positions = passages.runs(self._length)
        ngram_ids = self._runs.columns(hashes)
        hits = np.flatnonzero(ngram_ids != self._runs.unknown)
        return passages.holding(text_indices[hits], positions[hits]), ngram_ids[hits]

    def sources(self, ngram_id: int) -> np.ndarray:
        """Return the indices of all benchmark passages in which the n-gram starts."""
        return self._asked[self._bounds[ngram_id] : self._bounds[ngram_id + 1]]


class _BenchmarkMatcher:
    """Matches corpus chunks against one block of the benchmark."""

    def __init__(
        self, items: pa.RecordBatch, space: LatentSpace, config: ContaminationConfig
    ):
        self._space, self._rules = space, config
        item_passages, answer_passages = (
            Passages(items[name], space.vocabulary) for name in ("text", "answer")
        )
        self._directions = np.concatenate(
            [block for _, block in space.directions(item_passages)]
        ).T.copy()
        # Every verbatim item and every quote contains an n-gram of this length, as do most paraphrases.
        self._index = _NgramIndex(
            item_passages, max(min(config.min_item_words, config.quoted_words), 1)
        )
        self._targets = []
        for item_idx, start in zip(
            item_passages.text.tolist(), item_passages.start.tolist()
        ):
            words = item_passages.words_of(item_idx)
            answer = answer_passages.words_of(item_idx)
            window_start = max(
                min(start - STRIDE, len(words) - _COMPARISON_WINDOW_WORDS), 0
            )
            window = words[
                window_start : window_start + _COMPARISON_WINDOW_WORDS
            ].tolist()
            answer = answer if len(answer) else words[-config.closing_words :]
            item_id = items["item_id"][item_idx].as_py()
            self._targets.append(
                _MatchTarget(
                    item_id,
                    build_word_masks(window),
                    len(window),
                    start - window_start,
                    answer.tobytes(),
                )
            )
        # Surrounding words scale a short item's similarity by the square root of its fraction of the passage.
        fill_ratios = np.array(
            [
                max(target.n_words, config.min_item_words) / STRIDE
                for target in self._targets
            ],
            np.float32,
        )
        self._min_cosines = config.min_cosine * np.sqrt(np.minimum(fill_ratios, 1))

    def _confirm(
        self, target: _MatchTarget, words: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return (overlap, answer_found) if the words around `start` match the target, otherwise None."""
        config = self._rules
        aligned_start = start - target.lead
        if target.n_words < config.min_item_words:
            return None
        context = words[
            max(aligned_start - PASSAGE_WORDS, 0) : aligned_start
            + target.n_words
            + PASSAGE_WORDS
            + STRIDE
        ]
        context_words = context.tolist()
        n_shared = lcs_length(target.masks, context_words)
        if n_shared < min(config.min_shared_words, target.n_words):
            return None
        overlap = n_shared / target.n_words
        answer_found = target.answer in context.tobytes()
        if n_shared >= config.quoted_words and has_common_ngram(
            target.masks, context_words, config.quoted_words
        ):
            return overlap, answer_found
        if overlap < (config.answered_overlap if answer_found else config.min_overlap):
            return None
        matched_weight = self._space.weight(target.masks.keys() & context_words)
        return (
            (overlap, answer_found)
            if matched_weight >= config.min_weight * self._space.weight(target.masks)
            else None
        )

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the best verified match for each (document, item) pair."""
        passages = Passages(chunk["text"], self._space.vocabulary)
        best_matches = {}
        hit_passages, ngram_ids = self._index.find(passages)
        for offset, unit_vectors in self._space.directions(passages):
            cosines = unit_vectors @ self._directions
            candidates = cosines >= self._min_cosines
            batch_hits = slice(
                *np.searchsorted(hit_passages, [offset, offset + len(cosines)])
            )
            for passage_idx, ngram_id in set(
                zip(hit_passages[batch_hits].tolist(), ngram_ids[batch_hits].tolist())
            ):
                candidates[passage_idx - offset, self._index.sources(ngram_id)] = True
            for pair_idx in np.flatnonzero(candidates).tolist():
                passage_idx = offset + pair_idx // len(self._targets)
                target = self._targets[pair_idx % len(self._targets)]
                text_idx = int(passages.text[passage_idx])
                start = int(passages.start[passage_idx])
                if confirmed := self._confirm(
                    target, passages.words_of(text_idx), start
                ):
                    match = (*confirmed, float(cosines.flat[pair_idx]), start)
                    best_matches[text_idx, target.item_id] = max(
                        match, best_matches.get((text_idx, target.item_id), match)
                    )
        for (text_idx, item_id), match in best_matches.items():
            yield chunk["doc_id"][text_idx].as_py(), chunk["text_hash"][
                text_idx
            ].as_py(), item_id, *match


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the distinct items into blocks of about `block_bytes` and collect one block at a time."""
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text(benchmark).alias("text"),
        coalesce(answer, lit("")).alias("answer"),
    ).distinct()
    n_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 0
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block_idx in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        if block.num_rows:
            yield from block.sort_by(
                [(name, "ascending") for name in items.columns]
            ).combine_chunks().to_batches()


def _find_block_leaks(
    texts: DataFrame, items: pa.RecordBatch, config: ContaminationConfig
) -> DataFrame:
    space = fit_latent_space(texts, items["text"], config.rank)
    broadcast_matcher = texts.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(items, space, config)
    )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        return rows_to_columns(
            leak
            for chunk in chunks(batches)
            for leak in broadcast_matcher.value.leaks(chunk)
        )

    leaks = materialize_to_scratch(
        map_partitions(texts.select("*", text_hash()), search_partition, _LEAKS_SCHEMA),
        "leaks",
    )
    broadcast_matcher.unpersist()
    return leaks


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    block_leaks = [
        _find_block_leaks(texts, items, config)
        for items in _iter_benchmark_blocks(benchmark, config.block_bytes)
    ]
    return union_all(
        [create_local_dataframe(texts.sparkSession, [], _LEAKS_SCHEMA), *block_leaks]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Check every document against a benchmark with columns `item_id`, `text` and optionally `answer`.

    Returns one row per input row: doc_id, contaminated, and the sorted item_ids it leaks. The best
    match is described by item_id, overlap, answer_found, cosine and `start` (the passage's word
    offset), all of which are null for clean documents. Ties go to the larger item_id.

    Null or empty texts are clean, and null or empty items match nothing. Duplicate rows get the
    same result and duplicate items count once. Items with a null id still contaminate. An empty
    corpus returns no rows, an empty benchmark marks every document clean, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    leaks_by_doc = (
        _find_leaks(texts, benchmark, config)
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(
                struct("overlap", "answer_found", "item_id", "cosine", "start")
            ).alias("best"),
        )
    )
    results = lookup_join(
        texts.select("doc_id", text_hash()),
        leaks_by_doc,
        ["doc_id", "text_hash"],
        "left",
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        "best.*",
    )
    return restore_null_ids(results)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that `find_contamination` marks as clean, preserving all columns."""
    return exclude_documents(
        docs, _find_leaks(select_id_and_text(docs), benchmark, config)
    )
