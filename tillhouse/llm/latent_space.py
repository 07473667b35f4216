"""Latent semantic analysis of passages, using a randomized SVD with two passes over the corpus.

The matrix has a TF-IDF row for every passage of the corpus and of a set of queries. Following Halko,
Martinsson and Tropp (2011), the first pass multiplies it by a random sign matrix to find a basis of
its dominant row space. The second accumulates the Gram matrix of the rows in that basis, whose
eigenvectors give the right singular vectors. Tasks exchange only fixed-size partial sums.

Term frequency is binary, so a repeated word cannot dominate a passage's vector.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import sizes_to_offsets, mix64, positions_within_runs
from tillhouse.llm.tasks import sum_over_chunks
from tillhouse.llm.words import Words

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
_OVERSAMPLING = 16
_SLOTS_PER_TERM = 64
_COLLISION_SLOT = -1
_PASSAGE_BATCH_SIZE = 512


class Vocabulary:
    """Maps word hashes to matrix columns. Out-of-vocabulary words share a final zero-weight column."""

    def __init__(self, hashes: np.ndarray):
        self._terms = np.append(np.unique(hashes), np.uint64(0))
        self.unknown = len(self._terms) - 1
        slot_bits = (len(self._terms) * _SLOTS_PER_TERM).bit_length()
        self._shift = 64 - slot_bits
        slots, first_indices, n_terms = np.unique(
            self._terms[:-1] >> self._shift, return_index=True, return_counts=True
        )
        self._slots = np.full(1 << slot_bits, self.unknown, np.int32)
        self._slots[slots] = np.where(n_terms == 1, first_indices, _COLLISION_SLOT)

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index of each word hash. Only the rare slot collisions need a binary search."""
        columns = self._slots.take((hashes >> self._shift).view(np.int64))
        collisions = np.flatnonzero(columns == _COLLISION_SLOT)
        columns[collisions] = np.searchsorted(self._terms[:-1], hashes[collisions])
        return np.where(self._terms.take(columns) == hashes, columns, self.unknown)


class Passages:
    """Sliding windows of `PASSAGE_WORDS` words that start every `STRIDE` words and cover each text in full."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        words = Words.folded(texts)
        self._words = words
        self._unknown = vocabulary.unknown
        self._hashes = words.hashes()
        self._bounds = words.bounds
        n_halves = np.maximum(-(-words.counts // STRIDE), 2)
        half_offsets = sizes_to_offsets(n_halves)
        self._halves = np.full((half_offsets[-1], STRIDE), vocabulary.unknown, np.int32)
        flat_indices = np.repeat(
            half_offsets[:-1] * STRIDE, words.counts
        ) + positions_within_runs(words.counts)
        self._halves.ravel()[flat_indices] = vocabulary.columns(self._hashes)

        self.text = np.repeat(np.arange(len(texts)), n_halves - 1)
        self.start = positions_within_runs(n_halves - 1) * STRIDE
        self._first = half_offsets[self.text] + self.start // STRIDE

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self._hashes[self._bounds[text_idx] : self._bounds[text_idx + 1]]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and starting word offset of every n-gram of `length` words."""
        return self._words.windows(length)

    def holding(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each word, given its text index and position."""
        start, end = (
            np.searchsorted(self.text, texts, side) for side in ("left", "right")
        )
        return np.minimum(start + positions // STRIDE, end - 1)

    def columns(self, passage_slice: slice = slice(None)) -> np.ndarray:
        """Return one row of distinct term columns per passage, padded with the out-of-vocabulary column."""
        first_halves = self._first[passage_slice]
        columns = np.sort(
            np.hstack([self._halves[first_halves], self._halves[first_halves + 1]])
        )
        np.putmask(columns[:, 1:], columns[:, 1:] == columns[:, :-1], self._unknown)
        return np.sort(columns)

    def project(self, term_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Sum each passage's term vectors, yielding (first passage index, sums) for each batch."""
        for offset in range(0, len(self._first), _PASSAGE_BATCH_SIZE):
            columns = self.columns(slice(offset, offset + _PASSAGE_BATCH_SIZE))
            in_vocabulary = columns != self._unknown
            # Sort by descending term count so each step can skip passages with only padding left.
            order = np.argsort(-in_vocabulary.sum(axis=1))
            sums = np.zeros((len(columns), term_vectors.shape[1]), term_vectors.dtype)
            for terms, n_active in zip(
                columns[order].T, in_vocabulary.sum(axis=0).tolist()
            ):
                sums[:n_active] += term_vectors.take(terms[:n_active], axis=0)
            yield offset, sums[np.argsort(order)]


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model holding each term's passage-level IDF and its IDF-weighted right singular vector components."""

    vocabulary: Vocabulary
    idf: np.ndarray
    term_vectors: np.ndarray

    def weight(self, word_hashes: Iterable[int]) -> float:
        """Return the total IDF weight of the given word hashes."""
        return self.idf[
            self.vocabulary.columns(np.fromiter(word_hashes, np.uint64))
        ].sum()

    def directions(self, passages: Passages) -> Iterator[tuple[int, np.ndarray]]:
        """Yield L2-normalized passage vectors in batches. Passages with no in-vocabulary words are zero vectors."""
        for offset, vectors in passages.project(self.term_vectors):
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            yield offset, vectors / np.maximum(norms, 1e-12)[:, None]


def _compute_sketch(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, width: int
) -> np.ndarray:
    """Multiply term presence by a sparse sign matrix, and append each term's passage frequency as a final column.

    In that column, the out-of-vocabulary row holds the total passage count. A passage's sign is derived from
    its doc_id and position, so the sums are deterministic across partitionings and task retries.
    """
    passages = Passages(chunk["text"], vocabulary)
    columns = passages.columns()
    n_terms = vocabulary.unknown + 1
    passage_hashes = mix64(
        mix64(chunk["doc_id"].to_numpy())[passages.text]
        + passages.start.view(np.uint64)
    )
    signed_buckets = (passage_hashes % (2 * width)).view(np.int64)[:, None]
    counts = np.bincount(
        (columns * (2 * width) + signed_buckets).ravel(), minlength=n_terms * 2 * width
    )
    counts = counts.reshape(n_terms, 2, width)

    passage_frequencies = np.bincount(columns.ravel(), minlength=n_terms)
    passage_frequencies[vocabulary.unknown] = len(columns)
    return np.column_stack([counts[:, 0] - counts[:, 1], passage_frequencies])


def _compute_gram_matrix(passages: Passages, term_vectors: np.ndarray) -> np.ndarray:
    return sum(
        (block.T @ block).astype(np.float64)
        for _, block in passages.project(term_vectors)
    )


def fit_latent_space(texts: DataFrame, queries: pa.Array, rank: int) -> LatentSpace:
    """Fit a latent space of at most `rank` dimensions for matching `queries` against rows from `select_id_and_text`.

    The vocabulary is limited to query words, since no other word can contribute to a match. Model size
    therefore depends on the queries rather than the corpus. Query rows are scaled to the combined weight
    of the corpus rows; otherwise the space would capture only what is common in the corpus.
    """
    sc = texts.sparkSession.sparkContext
    vocabulary = Vocabulary(Words.folded(queries).hashes())
    query_passages = Passages(queries, vocabulary)
    n_terms = vocabulary.unknown + 1
    width = min(rank + _OVERSAMPLING, n_terms)
    broadcast_vocab = sc.broadcast(vocabulary)

    sums = sum_over_chunks(
        texts,
        lambda chunk: _compute_sketch(chunk, broadcast_vocab.value, width),
        (n_terms, width + 1),
    )
    idf = 1 + np.log((1 + sums[-1, -1]) / (1 + sums[:, -1:]))
    idf[vocabulary.unknown] = 0
    corpus_sketch = idf * sums[:, :-1]
    query_sketch = np.zeros((n_terms, width))
    random_projection = np.random.default_rng(0).standard_normal(
        (len(query_passages.text), width)
    ) / np.sqrt(width)
    for columns in query_passages.columns().T:
        np.add.at(query_sketch, columns, idf[columns] * random_projection)
    query_scale = max(
        np.linalg.norm(corpus_sketch) / max(np.linalg.norm(query_sketch), 1.0), 1.0
    )
    basis, _ = np.linalg.qr(corpus_sketch + query_scale * query_sketch)

    weighted_basis = (idf * basis).astype(np.float32)
    broadcast_basis = sc.broadcast(weighted_basis)
    gram = sum_over_chunks(
        texts,
        lambda chunk: _compute_gram_matrix(
            Passages(chunk["text"], broadcast_vocab.value), broadcast_basis.value
        ),
        (width, width),
    )
    _, eigenvectors = np.linalg.eigh(
        gram + query_scale**2 * _compute_gram_matrix(query_passages, weighted_basis)
    )
    return LatentSpace(
        vocabulary,
        idf.ravel(),
        (weighted_basis @ eigenvectors[:, -rank:]).astype(np.float32),
    )
