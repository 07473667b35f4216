"""Pack documents, in order, into training sequences that end at natural boundaries.

Dynamic programming picks the split points that minimise padding plus a penalty for every split inside
a document. Packing restarts every few megabytes of text, which lets tasks run independently at the
cost of one partially filled sequence in several hundred.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import positions_within_runs
from tillhouse.llm.documents import select_id_and_text, restore_null_ids
from tillhouse.llm.histogram_sort import RANGE_BYTES, range_partition_by_id
from tillhouse.llm.tasks import Batches, Columns, chunks, map_partitions
from tillhouse.llm.tokens import ENCODING_CHUNK_BYTES, TOKEN_ID_DTYPE, Encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_SENTENCE_END = re.compile(r"""\n|[.!?…。！？]["')\]”]*(</w>)?$""")
_OTHER, _CLOSING, _NUMERIC = range(3)


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting inside a document, in padding tokens. Splits between documents are free."""

    between_sentences: int = 32
    within_sentence: int = 128


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost splits from the first to the last sorted position, at most `length` apart.

    A window from i to j costs length - (positions[j] - positions[i]) + penalties[j]. The positions
    cancel along any path, so each step needs only the cheapest reachable split. A monotonic queue,
    ascending in both position and cost, keeps that split at its front, so the search is linear.
    """
    predecessors = {}
    reachable = deque([(0, positions[0])])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while position - reachable[0][1] > length:
            reachable.popleft()
        cost, predecessors[position] = reachable[0]
        cost += length + penalty
        while reachable and reachable[-1][0] >= cost:
            reachable.pop()
        reachable.append((cost, position))

    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _classify_tokens(tokenizer_path: str, end_id: int) -> np.ndarray:
    """Classify each token id as ending a sentence, starting with a digit, or neither."""
    tokenizer = Encoder(tokenizer_path).tokenizer
    texts = tokenizer.decode_batch(
        [[token] for token in range(max(tokenizer.get_vocab_size(), end_id + 1))]
    )
    token_classes = [
        (
            _CLOSING
            if _SENTENCE_END.search(text)
            else _NUMERIC if text[:1].isdigit() else _OTHER
        )
        for text in texts
    ]
    # The end-of-document token belongs to the document's last sentence.
    token_classes[end_id] = _CLOSING
    return np.array(token_classes, np.uint8)


def _find_candidate_splits(
    token_classes: np.ndarray,
    doc_bounds: np.ndarray,
    length: int,
    penalties: SplitPenalties,
) -> tuple[list[int], list[int]]:
    """Return the allowed split positions and their penalties.

    A long sentence can be split every sixteenth of a sequence, so a solution always exists.
    """
    cost = np.full(len(token_classes) + 1, -1, np.int32)
    cost[1:-1][
        (token_classes[:-1] == _CLOSING) & (token_classes[1:] == _OTHER)
    ] = penalties.between_sentences
    cost[doc_bounds] = 0

    boundaries = np.flatnonzero(cost >= 0)
    stride = max(length // 16, 1)
    n_inner = (np.diff(boundaries) - 1) // stride
    cost[
        np.repeat(boundaries[:-1], n_inner)
        + (positions_within_runs(n_inner) + 1) * stride
    ] = penalties.within_sentence
    positions = np.flatnonzero(cost >= 0)
    return positions.tolist(), cost[positions].tolist()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the tokens into sequences of at most `length`.

    Returns one row per document piece: doc_id, start (token offset in the document), length,
    doc_tokens, sequence_id, offset (in the sequence, contiguous from 0), and token_ids as little-endian
    unsigned 32-bit integers. Sequence ids increase with doc_id, with gaps between tasks. Ordering by
    sequence_id and offset reconstructs the corpus.

    A null or empty text yields only `end_id`, and a long text spans multiple sequences. Rows with
    duplicate ids are all packed, ordered by text hash, and null ids sort last. Ties in cost go to
    the latest split. Empty input returns no rows, and other columns are ignored.
    """
    if length < 1 or min(penalties.between_sentences, penalties.within_sentence) < 0:
        raise ValueError("length must be positive, and penalties must not be negative")
    sc = docs.sparkSession.sparkContext
    encoder = sc.broadcast(Encoder(tokenizer_path))
    token_classes = _classify_tokens(tokenizer_path, end_id)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        n_sequences = 0
        for chunk in chunks(batches, ENCODING_CHUNK_BYTES):
            token_ids, doc_bounds = encoder.value.encode(chunk["text"], end_id)
            splits = np.array(
                find_optimal_splits(
                    *_find_candidate_splits(
                        token_classes[token_ids], doc_bounds, length, penalties
                    ),
                    length
                )
            )
            piece_bounds = np.union1d(splits, doc_bounds)
            doc_idx = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
            sequence_idx = np.searchsorted(splits, piece_bounds[:-1], "right") - 1
            yield (
                chunk["doc_id"].take(doc_idx),
                piece_bounds[:-1] - doc_bounds[doc_idx],
                np.diff(piece_bounds),
                np.diff(doc_bounds)[doc_idx],
                (chunk["range_no"][0].as_py() << 32) + n_sequences + sequence_idx,
                piece_bounds[:-1] - splits[sequence_idx],
                [
                    token_ids[start:stop].astype(TOKEN_ID_DTYPE).tobytes()
                    for start, stop in pairwise(piece_bounds)
                ],
            )
            n_sequences += len(splits) - 1

    return restore_null_ids(
        map_partitions(
            range_partition_by_id(select_id_and_text(docs), range_bytes),
            pack_partition,
            _PIECES_SCHEMA,
        )
    )
