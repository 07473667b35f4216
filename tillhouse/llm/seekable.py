"""Read and write token files in the Zstandard seekable format, for random access to documents.

    data frames   token ids of 2 or 4 bytes; every frame is compressed independently
    directory     a skippable frame: a tag, the id width, then each document's id and token count
    seek table    a skippable frame: each preceding frame's compressed size, decompressed size and
                  checksum, then a footer

All numbers are little-endian. Any Zstandard decoder decompresses the whole file to the raw token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import sizes_to_offsets

FRAME_TOKENS = 1 << 15

# Magic numbers and the checksum flag of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_DIRECTORY_TAG = b"TOK1"
_FRAME_HEADER = struct.Struct("<II")
_DIRECTORY_HEADER = struct.Struct("<4sI")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated, malformed or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


class TokenFileWriter:
    """Streams documents to a token file. The file is only valid after `finish` is called."""

    def __init__(
        self, output: BinaryIO, max_token_id: int, frame_tokens: int = FRAME_TOKENS
    ):
        self._output = output
        self._id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._frame_bytes = frame_tokens * self._id_type.itemsize
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = b""
        self._directory = bytearray(
            _DIRECTORY_HEADER.pack(_DIRECTORY_TAG, self._id_type.itemsize)
        )
        self._frames: list[tuple[int, int, int]] = []

    def _put(self, frame: bytes, content: bytes) -> None:
        self._output.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))

    def _flush(self, n_bytes: int) -> None:
        for start in range(0, n_bytes, self._frame_bytes):
            content = self._pending[start : start + self._frame_bytes]
            self._put(self._compressor.compress(content), content)
        self._pending = self._pending[n_bytes:]

    def append(
        self, doc_ids: np.ndarray, n_tokens: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids."""
        self._directory += np.rec.fromarrays(
            [doc_ids, n_tokens], _DOCUMENT_ENTRY
        ).tobytes()
        self._pending += token_ids.astype(self._id_type).tobytes()
        self._flush(len(self._pending) - len(self._pending) % self._frame_bytes)

    def finish(self) -> None:
        """Write the last frame, the directory and the seek table."""
        self._flush(len(self._pending))
        self._put(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, self._compressor.compress(self._directory)
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._output.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )


class TokenFileReader:
    """Reads documents by their index in `doc_ids`. `starts` holds each document's token offset in the file."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")

        table_end = source.seek(0, 2) - _FOOTER.size
        n_frames, _, magic = _FOOTER.unpack(
            self._bytes(table_end, table_end + _FOOTER.size)
        )
        if magic != _FOOTER_MAGIC:
            raise CorruptFileError("the file doesn't end with a seek table")
        table = np.frombuffer(
            self._bytes(table_end - n_frames * _SEEK_ENTRY.itemsize, table_end),
            _SEEK_ENTRY,
        )
        self._checksums = table["checksum"]
        self._stored_at = sizes_to_offsets(table["stored"])
        self._plain_at = sizes_to_offsets(table["plain"][:-1])

        directory = self._decompress(
            self._stored_at[-2] + _FRAME_HEADER.size, self._stored_at[-1]
        )
        tag, id_bytes = _DIRECTORY_HEADER.unpack_from(directory)
        if tag != _DIRECTORY_TAG:
            raise CorruptFileError("the file has no directory of documents")
        self._id_type = np.dtype(f"<u{id_bytes}")
        documents = np.frombuffer(
            directory, _DOCUMENT_ENTRY, offset=_DIRECTORY_HEADER.size
        )
        self.doc_ids = documents["doc_id"]
        self.starts = sizes_to_offsets(documents["n_tokens"])

    def _bytes(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is cut short")
        self._source.seek(int(start))
        return self._source.read(int(stop - start))

    def _decompress(self, start: int, stop: int) -> bytes:
        try:
            return self._decompressor.decompress(self._bytes(start, stop))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"the frame at byte {start} is damaged") from error

    def _frame(self, frame_idx: int) -> bytes:
        if self._last_frame[0] != frame_idx:
            content = self._decompress(*self._stored_at[frame_idx : frame_idx + 2])
            if _checksum(content) != self._checksums[frame_idx]:
                raise CorruptFileError(f"frame {frame_idx} doesn't match its checksum")
            self._last_frame = (frame_idx, content)
        return self._last_frame[1]

    def read(self, doc_idx: int) -> np.ndarray:
        """Return one document's token ids, fetching and decompressing only the frames it spans."""
        start, stop = self.starts[doc_idx : doc_idx + 2] * self._id_type.itemsize
        first_frame, end_frame = np.searchsorted(self._plain_at, [start + 1, stop]) - (
            1,
            0,
        )
        content = b"".join(map(self._frame, range(first_frame, end_frame)))
        base_offset = self._plain_at[first_frame]
        return np.frombuffer(
            content[start - base_offset : stop - base_offset], self._id_type
        )
