"""Incremental exact deduplication of a corpus that arrives in batches.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch is stored as an
immutable snapshot of three tables:

    members   one narrow row per document
    texts     the batch's distinct texts, bucketed by a 64-bit digest; content is stored only for new texts
    filters   a binary fuse filter of each bucket's new digests

A batch's digests are probed against the filters of all previous snapshots. Only the positives are
joined to the buckets, which are read in place without a shuffle, and a text counts as known only
if it matches the stored content byte for byte. Duplicates within a batch are grouped together.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.names import text_literal
from tillhouse.llm.documents import (
    select_id_and_text,
    coalesce_doc_id,
    select_kept_documents,
    text_bytes,
    text_hash,
    restore_null_ids,
)
from tillhouse.llm.fuse_filter import FuseFilter
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    chunks,
    map_groups,
    map_partitions,
    map_rows,
)
from tillhouse.llm.words import WHITE_SPACE
from tillhouse.operators.frames import create_local_dataframe, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

BUCKET_BYTES = 16 << 20
_MAX_BUCKETS = 100_000
_MAX_SEEN_TEXTS = 200_000
_DIGEST_SCHEMA = "doc_id long, text_hash long, n_chars long, n_bytes long, digest long, sha256 binary"
_SCHEMAS = {
    "members": f"{_DIGEST_SCHEMA}, row_no long",
    "texts": "digest long, sha256 binary, first_snapshot int, content binary",
    "filters": "bucket int, seed int, segment_bits int, cells binary",
}


class _Snapshot(NamedTuple):
    number: int
    name: str
    n_buckets: int


def _normalize_and_hash(text: bytes) -> tuple[int, bytes, bytes]:
    """Remove whitespace and return the 64-bit digest, the SHA-256 and the normalized bytes."""
    content = text.translate(None, WHITE_SPACE)
    sha256 = hashlib.sha256(content).digest()
    return int.from_bytes(sha256[:8], "big", signed=True), sha256, content


def _emit_member_row(doc_id: int, row_hash: int, text: bytes) -> Iterator[tuple]:
    digest, sha256, content = _normalize_and_hash(text)
    yield doc_id, row_hash, len(text.decode()), len(content), digest, sha256


def _emit_distinct_contents(batches: Batches) -> Iterator[Columns]:
    """Deduplicate texts map-side with a bounded cache, so large duplicate groups add little to the shuffle."""
    seen_hashes = set()
    for chunk in chunks(batches):
        new_rows = {
            row[1]: row
            for row in map(_normalize_and_hash, chunk["text"].to_pylist())
            if row[1] not in seen_hashes
        }
        if len(seen_hashes) > _MAX_SEEN_TEXTS:
            seen_hashes.clear()
        seen_hashes.update(new_rows)
        yield from rows_to_columns(new_rows.values())


def _build_filter(batches: Batches) -> Iterator[Columns]:
    batches = list(batches)
    fuse_filter = FuseFilter.build(
        np.concatenate([batch["digest"].to_numpy() for batch in batches])
    )
    return rows_to_columns([(batches[0]["bucket"][0].as_py(), *fuse_filter)])


def _probe_filters(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for digest_list, *filter_fields in zip(*batch.columns):
            digests = digest_list.values.to_numpy()
            yield [
                digests[
                    FuseFilter(*(field.as_py() for field in filter_fields)).may_contain(
                        digests
                    )
                ]
            ]


def _bucket_column(snapshot: _Snapshot) -> Column:
    return pmod(F.hash("digest"), snapshot.n_buckets).alias("bucket")


class SnapshotStore:
    """Stores snapshots under a folder. A batch is visible only once its commit file exists."""

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._bucket_bytes = bucket_bytes

    def _snapshots(self) -> list[_Snapshot]:
        commits_dir = f"{self._folder}/commits"
        names = [
            name
            for name in files.list_names(self._spark, commits_dir)
            if name.isdigit()
        ]
        return [
            _Snapshot(
                **json.loads(files.read_text(self._spark, f"{commits_dir}/{name}"))
            )
            for name in names
        ]

    def _path(self, name: str, table: str) -> str:
        return f"{self._folder}/{name}/{table}"

    def _read(self, name: str, table: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[table]).parquet(self._path(name, table))

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
        table_name = f"tillhouse_texts_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _exact_buckets(self, snapshot: _Snapshot) -> DataFrame:
        with self._catalog_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({_SCHEMAS['texts']}) USING parquet "
                f"CLUSTERED BY (digest) INTO {snapshot.n_buckets} BUCKETS "
                f"LOCATION {text_literal(self._path(snapshot.name, 'texts'))}"
            )
            return self._spark.table(table_name).filter(
                col("first_snapshot") == snapshot.number
            )

    def _positives(self, incoming: _Snapshot, previous: _Snapshot) -> DataFrame:
        """Return the incoming digests that pass a previous snapshot's filters, including false positives."""
        # Salt the probes so a large batch is not concentrated on the few filters of a small snapshot.
        n_salts = math.ceil(incoming.n_buckets / previous.n_buckets)
        probes = (
            self._read(incoming.name, "members")
            .groupBy(_bucket_column(previous), pmod("digest", n_salts))
            .agg(collect_set("digest").alias("digests"))
        )
        joined = lookup_join(probes, self._read(previous.name, "filters"), "bucket")
        return map_partitions(
            joined.select("digests", "seed", "segment_bits", "cells"),
            _probe_filters,
            "digest long",
        )

    def _write_texts(
        self, texts: DataFrame, snapshot: _Snapshot, previous_snapshots: list[_Snapshot]
    ) -> None:
        distinct_texts = (
            map_partitions(
                texts.select(text_bytes()),
                _emit_distinct_contents,
                "digest long, sha256 binary, content binary",
            )
            .repartition(snapshot.n_buckets, "digest")
            .distinct()
        )
        candidates = [
            self._exact_buckets(previous).join(
                self._positives(snapshot, previous), "digest", "left_semi"
            )
            for previous in previous_snapshots
        ]
        candidates_by_digest = (
            union_all(
                [
                    create_local_dataframe(self._spark, [], _SCHEMAS["texts"]),
                    *candidates,
                ]
            )
            .repartition(snapshot.n_buckets, "digest")
            .groupBy("digest")
            .agg(collect_list(struct("first_snapshot", "content")).alias("lookalikes"))
        )
        first_seen = get(
            F.filter(
                "lookalikes", lambda candidate: candidate.content == col("content")
            ),
            0,
        ).first_snapshot
        snapshot_texts = distinct_texts.join(
            candidates_by_digest, "digest", "left"
        ).select(
            "digest",
            "sha256",
            coalesce(first_seen, lit(snapshot.number)).alias("first_snapshot"),
            when(first_seen.isNull(), col("content")).alias("content"),
        )
        with self._catalog_name() as table_name:
            snapshot_texts.write.bucketBy(snapshot.n_buckets, "digest").saveAsTable(
                table_name,
                "parquet",
                path=self._path(snapshot.name, "texts"),
                compression="zstd",
            )

    def _members(self, snapshot: _Snapshot) -> DataFrame:
        first_snapshots = self._read(snapshot.name, "texts").select(
            "sha256", "first_snapshot"
        )
        members = lookup_join(
            self._read(snapshot.name, "members"), first_snapshots, "sha256"
        )
        return members.withColumn("snapshot", lit(snapshot.number))

    def ingest(self, docs: DataFrame) -> DataFrame:
        """Store a batch as the next snapshot. Snapshots are numbered from 0.

        Returns each row's doc_id, text_hash, the `first_snapshot` that contained its text, and whether
        that text was `known` before this batch.
        """
        previous_snapshots = self._snapshots()
        name = f"snapshot-{uuid.uuid4().hex}"
        texts = select_id_and_text(docs)
        members = map_rows(
            texts.select("doc_id", text_hash(), text_bytes()),
            _emit_member_row,
            _DIGEST_SCHEMA,
        )
        members.withColumn("row_no", monotonically_increasing_id()).write.parquet(
            self._path(name, "members")
        )

        n_bytes = (
            self._read(name, "members")
            .agg(F.sum(col("n_bytes") + length("sha256")))
            .first()[0]
            or 1
        )
        snapshot = _Snapshot(
            len(previous_snapshots),
            name,
            min(math.ceil(n_bytes / self._bucket_bytes), _MAX_BUCKETS),
        )
        self._write_texts(texts, snapshot, previous_snapshots)

        new_texts = self._read(name, "texts").filter(
            col("first_snapshot") == snapshot.number
        )
        filters = map_groups(
            new_texts.select(_bucket_column(snapshot), "digest"),
            ["bucket"],
            _build_filter,
            _SCHEMAS["filters"],
        )
        filters.write.parquet(self._path(name, "filters"))

        commit_path = f"{self._folder}/commits/{snapshot.number:08d}"
        files.write_text_atomically(
            self._spark, commit_path, json.dumps(snapshot._asdict())
        )
        is_known = (col("first_snapshot") < snapshot.number).alias("known")
        return restore_null_ids(
            self._members(snapshot).select(
                "doc_id", "text_hash", "first_snapshot", is_known
            )
        )

    def verdicts(self) -> DataFrame:
        """Return the result of `find_exact_duplicates` for all documents ingested so far."""
        snapshots = self._snapshots()
        if not snapshots:
            raise FileNotFoundError(f"no snapshot under {self._folder}")
        group_keys = ["first_snapshot", "sha256"]
        sort_key = struct(
            (-col("n_chars")).alias("shortness"),
            "doc_id",
            "text_hash",
            "snapshot",
            "row_no",
        )
        members = union_all(map(self._members, snapshots))
        groups = members.groupBy(*group_keys).agg(
            F.min(sort_key).alias("best"), count("*").alias("group_size")
        )
        results = lookup_join(members, groups, group_keys).select(
            "doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == col("best")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            "text_hash",
        )
        return restore_null_ids(results, "keep_id")


def find_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Group duplicate texts and mark the row with the most code points as kept, breaking ties by smallest id.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (whitespace removed) and
    text_hash. Rows are ingested into a scratch store in `n_batches` batches. More batches mean smaller
    shuffles and more scans, but do not change the result.

    Null, empty and blank texts form one group. Exactly one row per group is kept, even among identical
    rows, and null ids sort last in ties. An empty table returns no rows, and other columns are ignored.
    """
    store = SnapshotStore(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "snapshots")
    )
    for batch_idx in range(n_batches):
        store.ingest(
            docs.filter(pmod(xxhash64(coalesce_doc_id(docs)), n_batches) == batch_idx)
        )
    return store.verdicts()


def drop_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    return select_kept_documents(docs, find_exact_duplicates(docs, n_batches))
