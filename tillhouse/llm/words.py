"""Vectorized word tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import sizes_to_offsets, mix64, positions_within_runs

WHITE_SPACE = b" \t\n\v\f\r"

_WORD_BYTE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_SHORT_WORD_BYTES = 32


class Words:
    """The flattened words of a batch of texts. Text i spans word indices bounds[i]:bounds[i + 1]."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(self._data.translate(_WORD_BYTE_MASK), bool)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = edges[::2] + 1
        self._sizes = edges[1::2] - edges[::2]
        self._eight_bytes_at = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=1
        )
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize the texts, treating punctuation and symbols as whitespace."""
        lowercased = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
        )
        return cls(
            [
                text.translate(_PUNCTUATION_TO_SPACE)
                for text in lowercased.cast(pa.binary()).to_pylist()
            ]
        )

    @cached_property
    def prefixes(self) -> np.ndarray:
        """The first eight bytes of each word as a little-endian integer, zero-padded for shorter words."""
        return (
            self._eight_bytes_at[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self._sizes, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        starts, sizes = self._starts, self._sizes
        hashes = mix64(self.prefixes + sizes.view(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            chunks = (
                self._eight_bytes_at[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(
                self._data[starts[index] : starts[index] + sizes[index]]
            )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and starting word offset of each `length`-word n-gram within a text."""
        hashes = self.hashes()
        rolling_hashes = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
        counts = np.maximum(self.counts - length + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = positions_within_runs(counts)
        return (
            mix64(rolling_hashes[self.bounds[text_indices] + starts]),
            text_indices,
            starts,
        )
