"""Tokenize texts with the `tokenizers` library, caching the token ids of repeated words."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.words import WHITE_SPACE

ENCODING_CHUNK_BYTES = 4 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 1_000_000
_PIECES_PER_CALL = 2000
_ID_LIST_TYPE = pa.list_(pa.uint32())
_PUNCTUATION_MARKS = b".,"
# Places each character class before and after whitespace to test which split points are safe for a tokenizer.
_PROBE_TEXT = "It's  a test.\n\nLine 12 3\tends,\r\n (é) 漢 字 \n x!\nof the 's \xa0y  \ne.g.,so,1.x"
# The last two UTF-8 bytes of each non-ASCII whitespace character, as integers.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:], "big")
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == "\N{MONGOLIAN VOWEL SEPARATOR}"
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _split_texts(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each separator that ends a word. Return the pieces and each text's offsets into them.

    A punctuation mark ends a word only after an ASCII letter.
    """
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    codes = np.frombuffer(data, np.uint8)
    is_separator = np.frombuffer(
        data.translate(bytes(byte in separators for byte in range(256))), bool
    )
    splits = np.flatnonzero(is_separator[1:] & (codes[:-1] > ord(" "))) + 1
    prev_lower = codes[splits - 1] | 0x20
    splits = splits[
        (codes[splits] <= ord(" "))
        | (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    ]
    after_multibyte = splits[codes[splits - 1] >= 0x80]
    suffixes = (
        codes[after_multibyte - 2].astype(np.int32) << 8 | codes[after_multibyte - 1]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = True
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, text_offsets)


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Most tokenizers never merge across word boundaries. For those, texts are split into words and
    only the words missing from the worker's LRU cache are encoded. Other tokenizers receive whole
    texts. Broadcast the encoder before use so that each worker reuses its cache across tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _separators(self) -> bytes:
        """The separators at which text can be split without changing its pre-tokenization."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(token.rstrip for token in added_tokens):
            return b""

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        def split_text(text: str, separators: bytes) -> list[str]:
            return _split_texts(pa.array([text]), separators)[0].to_pylist()

        for separators in (WHITE_SPACE + _PUNCTUATION_MARKS, WHITE_SPACE, b" "):
            splits_match = list(
                chain.from_iterable(
                    map(pre_tokenize, split_text(_PROBE_TEXT, separators))
                )
            ) == pre_tokenize(_PROBE_TEXT)
            if splits_match and all(
                len(split_text(token.content, separators)) == 1
                for token in added_tokens
            ):
                return separators
        return b""

    def _encode_each(self, pieces: pa.Array) -> list[pa.Array]:
        encoded = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces.slice(start, _PIECES_PER_CALL).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return encoded

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece and mark the pieces as most recently used in the cache."""
        input_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, *self._encode_each(unique_pieces.take(misses))]
        ).take(cache_indices)

        if self._separators:
            retained_indices = np.flatnonzero(input_indices < 0)[
                : max(_REMEMBERED_PIECES - len(unique_pieces), 0)
            ]
            self._pieces = pa.concat_arrays(
                [unique_pieces, self._pieces.take(retained_indices)]
            )
            self._ids = pa.concat_arrays([ids, self._ids.take(retained_indices)])
        return ids

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and offsets of non-null texts, appending `end_id` to each if given."""
        pieces, piece_offsets = _split_texts(texts, self._separators)
        dict_array = pc.dictionary_encode(pieces)
        id_lists = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        # Arrow would otherwise retain the memory from earlier copies of the cache, about 100 MB per worker.
        pa.default_memory_pool().release_unused()
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()[piece_offsets].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
