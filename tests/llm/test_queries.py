import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.sql_check import assert_matches_sql
from tillhouse.llm import plain_sql, queries
from tillhouse.llm.simhash import compute_simhash
from tillhouse.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder) -> list[tuple]:
    return collect_sorted_rows(queries.read(spark, folder), "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, plain_sql.EXACT_DUPLICATES_SQL),
        (queries.frequent_lines, plain_sql.FREQUENT_LINES_SQL),
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_duplicates", "frequent_lines", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_token_checksums_cover_little_endian_ids_including_eos(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text for _, text in texts], add_special_tokens=False
    )
    expected = [
        (row[0], zlib.crc32(np.array([*encoding.ids, 2], "<u4")))
        for row, encoding in zip(texts, encodings)
    ]
    assert (
        collect_sorted_rows(
            queries.token_file_contents(spark, folder), "doc_id", "ids_crc32"
        )
        == expected
    )


def test_fingerprints_are_reported_as_unsigned_hexadecimal(spark, folder, texts):
    expected = [
        (doc_id, f"{compute_simhash(text.encode(), 3) % 2**64:016x}")
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, folder), "doc_id", "fingerprint"
        )
        == expected
    )


def test_shards_report_each_text_checksum(spark, folder, texts):
    expected = [
        (doc_id, zlib.crc32(text.encode()), "bytes", None) for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.balanced_shards(spark, folder),
            "doc_id",
            "text_crc32",
            "law",
            "grown_shard",
        )
        == expected
    )
