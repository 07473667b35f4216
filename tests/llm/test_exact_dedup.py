import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import get_parquet_mtimes, sorted_rows, collect_sorted_rows
from tests.llm.corpus import by_id, generate_text
from tillhouse.llm.exact_dedup import SnapshotStore, find_exact_duplicates
from tillhouse.llm.fuse_filter import FuseFilter

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_content = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), by_id(row))):
        ids_by_content[b"".join((row[1] or "").encode().split())].append(row[0])
    return sorted_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(content).hexdigest())
        for content, ids in ids_by_content.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50, 3000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_low_false_positive_rate(n_keys):
    keys = np.arange(n_keys) * 3
    fuse_filter = FuseFilter.build(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(100_000) * 3 + 1).mean() < 1.3 / 256
    assert len(fuse_filter.table) < 1.2 * n_keys + 1000


def test_edge_case_rows_match_brute_force(documents, odd_rows):
    assert collect_sorted_rows(
        find_exact_duplicates(documents(odd_rows)), *RESULT_COLUMNS
    ) == brute_force(odd_rows)


def test_incremental_ingest_deduplicates_without_rewriting_snapshots(
    spark, documents, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    texts = [generate_text(rng, 12) for _ in range(3000)]
    first_batch = list(enumerate(texts[:500]))
    second_batch = [
        (1000 + n, text.replace(" ", "\n ") if n % 2 else text)
        for n, text in enumerate(texts[400:])
    ]
    second_batch += [(9000 + n, texts[-1]) for n in range(1000)]

    SnapshotStore(spark, str(tmp_path), bucket_bytes=20_000).ingest(
        documents(first_batch)
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    reopened_store = SnapshotStore(spark, str(tmp_path), bucket_bytes=50_000)
    assert collect_sorted_rows(
        reopened_store.ingest(documents(second_batch)).filter("known"), "doc_id"
    ) == [(1000 + n,) for n in range(100)]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert collect_sorted_rows(
        reopened_store.verdicts(), *RESULT_COLUMNS
    ) == brute_force(first_batch + second_batch)


def test_hash_collision_is_not_treated_as_duplicate(spark, documents, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.ingest(documents([(1, "some text")]))
    # Simulate a hash collision by changing the stored content while keeping its digest.
    (bucket_path,) = tmp_path.glob("*/texts/*.parquet")
    texts = pq.read_table(bucket_path)
    pq.write_table(
        texts.set_column(3, "content", pa.array([b"othertext"])), bucket_path
    )
    bucket_path.with_name(f".{bucket_path.name}.crc").unlink()
    assert collect_sorted_rows(
        store.ingest(documents([(2, "some text")])), "doc_id", "known"
    ) == [(2, False)]
