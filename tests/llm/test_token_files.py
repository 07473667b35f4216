import io
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.helpers import sorted_rows, collect_sorted_rows
from tests.llm.corpus import by_id, generate_text, make_skewed_id_rows
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import tokenizer_file


class CountingFile(io.BytesIO):
    n_read = 0

    def read(self, size=-1):
        self.n_read += size
        return super().read(size)


def make_token_file(largest_id: int) -> tuple[bytes, np.ndarray]:
    """Return the bytes and token IDs of a file with 100 documents of 700 tokens each, in 1000-token frames."""
    token_ids = np.random.default_rng(0).integers(0, largest_id, (100, 700))
    output = io.BytesIO()
    writer = TokenFileWriter(output, largest_id, frame_tokens=1000)
    for start in range(0, 100, 25):
        writer.append(
            np.arange(start, start + 25),
            np.full(25, 700),
            token_ids[start : start + 25].ravel(),
        )
    writer.finish()
    return output.getvalue(), token_ids


@pytest.mark.parametrize(
    ("largest_id", "stored_as"), [(65_535, "<u2"), (200_000, "<u4")]
)
def test_token_file_is_readable_by_standard_zstd_decoder(largest_id, stored_as):
    content, token_ids = make_token_file(largest_id)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == token_ids.astype(stored_as).tobytes()
    reader = TokenFileReader(io.BytesIO(content))
    assert np.array_equal([reader.read(index) for index in range(100)], token_ids)


def test_document_lookup_reads_only_required_frames():
    content, token_ids = make_token_file(50_000)
    source = CountingFile(content)
    assert np.array_equal(TokenFileReader(source).read(41), token_ids[41])
    assert source.n_read < len(content) / 20


def test_corruption_is_detected_and_other_frames_remain_readable():
    content, token_ids = make_token_file(50_000)
    # Flip one bit to corrupt the first frame.
    reader = TokenFileReader(
        io.BytesIO(content[:500] + bytes([content[500] ^ 1]) + content[501:])
    )
    assert np.array_equal(reader.read(50), token_ids[50])
    with pytest.raises(CorruptFileError):
        reader.read(0)
    for n_bytes in (3, len(content) - 1):
        with pytest.raises(CorruptFileError):
            TokenFileReader(io.BytesIO(content[:n_bytes]))


def expected_token_rows(rows: list[tuple], tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in sorted(rows, key=by_id):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return expected


def test_corpus_round_trip_preserves_tokens_and_order(
    spark, frame, documents, odd_rows, tmp_path
):
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    output_dir = tmp_path / "new token folder"
    write_token_files(
        documents(odd_rows[::-1]),
        str(output_dir),
        tokenizer_path,
        2,
        frame_tokens=500,
        file_text_bytes=100_000,
    )
    assert len(list(output_dir.glob("*.zst"))) == (3 if odd_rows else 0)
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "tokens-00000-lost.zst").write_bytes(b"half a file")

    expected = expected_token_rows(odd_rows, tokenizer_path)
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == sorted_rows(
        expected
    )

    requested_ids = [5, 5, 8, 99, None]
    subset_df = read_token_files(
        spark,
        str(output_dir),
        frame("doc_id long", [(doc_id,) for doc_id in requested_ids]),
    )
    assert collect_sorted_rows(subset_df) == sorted_rows(
        row for row in expected if row[0] in requested_ids
    )


@pytest.mark.parametrize("crowded", [None, 600])
def test_skewed_doc_id_is_split_across_files(
    spark, frame, documents, tmp_path, crowded
):
    rng = random.Random(4)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    rows = make_skewed_id_rows([generate_text(rng, 40) for _ in range(1200)], crowded)
    write_token_files(
        documents(rows), str(tmp_path), tokenizer_path, 2, file_text_bytes=13_000
    )
    assert max(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "manifest")), "n_documents"
        )
    ) < (len(rows) / 6,)

    requested_ids = [crowded, 599, 601, 1199]
    subset_df = read_token_files(
        spark,
        str(tmp_path),
        frame("doc_id long", [(doc_id,) for doc_id in requested_ids]),
    )
    assert collect_sorted_rows(subset_df) == sorted_rows(
        row
        for row in expected_token_rows(rows, tokenizer_path)
        if row[0] in requested_ids
    )
