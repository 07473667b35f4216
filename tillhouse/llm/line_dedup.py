"""Remove boilerplate lines by probing a compact index of line counts. Lines are never shuffled.

A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. The
index is a table of shards, each a minimal perfect hash over the distinct key hashes with an array of
fingerprints and an array of document counts. Keys that occur in only one document aren't stored, so
a missing key implies a count of one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.documents import select_id_and_text, text_bytes, restore_null_ids
from tillhouse.llm.perfect_hash import CountTable
from tillhouse.llm.storage import resolve_filesystem, materialize_to_scratch
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_chunks,
    map_groups,
    rows_in,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

SHARD_KEYS = 100_000
MAX_IN_MEMORY_BYTES = 128 << 20
_PROBES_PER_GROUP = 1_000_000
_SHARDS_SCHEMA = f"shard int, n_copies int, {CountTable.COLUMNS}"
_TABLE_COLUMNS = ["level_words", "bits", "fingerprints", "counts"]
_CLEANED_SCHEMA = "doc_id long, text string, n_lines long, n_dropped long"


@dataclass(frozen=True)
class LineIndex:
    """A persisted line-count index, reusable for any threshold of two or more documents."""

    location: str
    n_shards: int
    n_bytes: int


def _hashes(keys) -> np.ndarray:
    """Return the 128-bit hashes of the keys as two int64 columns."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8").reshape(-1, 2)


def _stack_hash_columns(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


def _with_owner_hash(docs: DataFrame) -> DataFrame:
    """Select id, text and `owner`, a hash of both that distinguishes rows sharing only an id or a text."""
    return select_id_and_text(docs).select(
        "doc_id", xxhash64("doc_id", "text").alias("owner"), text_bytes()
    )


def _extract_line_keys(texts: DataFrame, min_chars: int) -> DataFrame:
    """Hash each row's distinct line keys of at least `min_chars` code points, tagged with its `owner`."""

    def hash_distinct_keys(chunk: pa.RecordBatch) -> Columns:
        keys = [
            {
                key
                for key in map(bytes.strip, text.lower().split(b"\n"))
                if len(key.decode()) >= min_chars
            }
            for text in chunk["text"].to_pylist()
        ]
        owners = np.repeat(chunk["owner"].to_numpy(), list(map(len, keys)))
        return owners, *_hashes(chain.from_iterable(keys)).T

    return map_chunks(
        texts.select("owner", "text"),
        hash_distinct_keys,
        "owner long, high long, low long",
    )


def build_line_index(
    docs: DataFrame, min_chars: int = 1, shard_keys: int = SHARD_KEYS
) -> LineIndex:
    """Build and write an index of document counts for keys of at least `min_chars` code points."""
    spark = docs.sparkSession
    keys = _extract_line_keys(_with_owner_hash(docs), min_chars)
    counts = materialize_to_scratch(
        keys.groupBy("high", "low").agg(count("*").alias("n")), "line-counts"
    )
    n_singletons, n_recurring = counts.selectExpr(
        "count_if(n = 1)", "count_if(n > 1)"
    ).first()
    n_shards = max(math.ceil(n_recurring / shard_keys), 1)

    def build_shard(batches: Batches) -> Iterator[Columns]:
        rows = pa.Table.from_batches(batches)
        doc_counts = rows["n"].to_numpy()
        n_copies = math.ceil(
            (doc_counts.sum() + n_singletons / n_shards) / _PROBES_PER_GROUP
        )
        table = CountTable.build(_stack_hash_columns(rows), doc_counts)
        return rows_to_columns([(rows["shard"][0].as_py(), n_copies, *table.columns)])

    location = files.qualify_path(
        spark, f"{create_scratch_folder(spark, 'line-index')}/shards"
    )
    recurring = counts.filter("n > 1").withColumn(
        "shard", pmod("high", n_shards).cast("int")
    )
    map_groups(recurring, ["shard"], build_shard, _SHARDS_SCHEMA).write.parquet(
        location, compression="none"
    )
    return LineIndex(location, n_shards, files.size_in_bytes(spark, location))


@lru_cache(maxsize=1)
def _load_shards(index: LineIndex) -> dict[int, CountTable]:
    file_system, path = resolve_filesystem(index.location)
    shards = pq.read_table(
        path,
        columns=["shard", *_TABLE_COLUMNS],
        filesystem=file_system,
        use_threads=False,
    )
    return {shard: CountTable(*columns) for shard, *columns in rows_in(shards)}


def _lookup_counts_in_memory(index: LineIndex, hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(hashes), np.int64)
    shards = hashes[:, 0] % index.n_shards
    for shard, table in _load_shards(index).items():
        row_idx = np.flatnonzero(shards == shard)
        counts[row_idx] = table.counts_of(hashes[row_idx])
    return counts


def _frequent_keys_by_document(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Find each document's frequent keys by cogrouping with the shards. Hot shards are salted to avoid skew."""

    def read_shards() -> DataFrame:
        return texts.sparkSession.read.schema(_SHARDS_SCHEMA).parquet(index.location)

    def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        table = CountTable(*next(rows_in(shard.select(_TABLE_COLUMNS))))
        return probe_rows.select(["owner", "low"]).filter(
            table.counts_of(_stack_hash_columns(probe_rows)) >= min_documents
        )

    hashes = _extract_line_keys(texts, min_chars=0).withColumn(
        "shard", pmod("high", index.n_shards).cast("int")
    )
    probes = lookup_join(hashes, read_shards().select("shard", "n_copies"), "shard")
    probes = probes.withColumn("copy", pmod(F.hash("owner", "low"), "n_copies"))
    replicas = read_shards().withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )
    return (
        probes.groupBy("shard", "copy")
        .cogroup(replicas.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "owner long, low long")
        .groupBy("owner")
        .agg(collect_set("low").alias("frequent"))
    )


def remove_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    resident_bytes: int = MAX_IN_MEMORY_BYTES,
) -> DataFrame:
    """Remove every occurrence of lines whose key appears in at least `min_documents` documents.

    Returns one row per input row: doc_id, text (the remaining lines, unchanged), n_lines and
    n_dropped. The `index` is built from `docs` unless one is given. If it fits in `resident_bytes`,
    every worker loads it from shared storage and the texts aren't shuffled. Otherwise the hashes are
    shuffled by shard and the matches are joined back to the documents. Both give the same result.

    A null or empty text counts as one empty line, and blank lines are kept. A key counts once per
    row, so duplicate rows count as separate documents, with or without an id. Empty input returns
    no rows, and other columns are ignored.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    index = index or build_line_index(docs)
    texts = _with_owner_hash(docs)
    fits_in_memory = index.n_bytes <= resident_bytes
    if not fits_in_memory:
        texts = lookup_join(
            texts,
            _frequent_keys_by_document(texts, index, min_documents),
            "owner",
            "left",
        )

    def filter_lines(chunk: pa.RecordBatch) -> Columns:
        lines = [text.split(b"\n") for text in chunk["text"].to_pylist()]
        hashes = _hashes(line.strip().lower() for line in chain.from_iterable(lines))
        if fits_in_memory:
            keep_mask = _lookup_counts_in_memory(index, hashes) < min_documents
        else:
            keep_mask = ~np.isin(hashes[:, 1], chunk["frequent"].flatten().to_numpy())
        bounds = sizes_to_offsets(list(map(len, lines)))
        cleaned_texts = [
            b"\n".join(compress(doc_lines, keep_mask[start:stop]))
            for doc_lines, (start, stop) in zip(lines, pairwise(bounds))
        ]
        return (
            chunk["doc_id"],
            cleaned_texts,
            np.diff(bounds),
            np.diff(sizes_to_offsets(~keep_mask)[bounds]),
        )

    return restore_null_ids(map_chunks(texts, filter_lines, _CLEANED_SCHEMA))
