"""Detect near-duplicates with SimHash, using a Gray-order index to avoid an all-pairs comparison.

Two fingerprints within Hamming distance d match on at least one of d + 1 blocks. Each distinct
fingerprint is therefore added to d + 1 tables, rotated so that a different block leads in each.
The tables are sorted by Gray rank and split into equal-sized range partitions, and each task
indexes and searches one range. Range boundaries fall between leading-block values unless a value
is skewed. In that case, its fingerprints also probe any later ranges that cannot be pruned by an
index of each range's common bits. No matches are missed in either case.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bit_or, coalesce, col, expr, lit, struct
from xxhash import xxh64_digest

from tillhouse.llm.components import (
    EDGES_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from tillhouse.llm.documents import (
    select_id_and_text,
    select_kept_documents,
    text_bytes,
    text_hash,
    restore_null_ids,
)
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.llm.histogram_sort import KeyHistogram, count_below
from tillhouse.llm.storage import materialize_to_scratch
from tillhouse.llm.tasks import Batches, Columns, map_partitions, map_rows
from tillhouse.operators.joins import lookup_join

RANGE_ENTRIES = 100_000
_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_RANK_BITS = 58
_MAX_DISTANCE = 15
_PARTITIONED_ENTRIES_SCHEMA = (
    "range_no int, visitor boolean, table_no int, code long, fingerprint long"
)


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bits set in over half of its XXH64 shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "big",
        signed=True,
    )


def _block_bits(max_distance: int) -> int:
    return 64 // max(max_distance + 1, 2)


def _leading_block_mask(max_distance: int) -> int:
    return 2**64 - 2 ** (64 - _block_bits(max_distance))


def _build_table_entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per distinct fingerprint and table, with a rotated `code` and a `key` of table and Gray rank."""
    rotation = f"table_no * {_block_bits(max_distance)}"
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"explode(sequence(0, {max_distance})) AS table_no")
        .selectExpr(
            "*",
            f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation}) AS code",
        )
        .selectExpr("*", "code AS key")
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "key", expr(f"key ^ shiftrightunsigned(key, {shift})")
        )
    key_expr = f"shiftleft(bigint(table_no), {_RANK_BITS}) | shiftrightunsigned(key, {64 - _RANK_BITS})"
    return entries.withColumn("key", expr(key_expr))


def _group_by_table(batch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the table number, row indices and unsigned codes for each table in a batch of entries."""
    tables = batch["table_no"].to_numpy()
    codes = batch["code"].to_numpy().view(np.uint64)
    for table in np.unique(tables).tolist():
        row_indices = np.flatnonzero(tables == table)
        yield table, row_indices, codes[row_indices]


def _route_probes(
    batches: Batches, summaries: np.ndarray, max_distance: int
) -> Iterator[Columns]:
    """Route entries as probes to later candidate ranges. Each summary is (table, range, AND of codes, OR of codes)."""
    for batch in batches:
        for table, row_indices, codes in _group_by_table(batch):
            _, ranges, and_masks, or_masks = summaries[summaries[:, 0] == table].T
            index = GrayIndex(and_masks.view(np.uint64), or_masks.view(np.uint64))
            for query, leaf in index.search(
                codes, max_distance, _leading_block_mask(max_distance)
            ):
                is_later = (
                    ranges[leaf] > batch["range_no"].to_numpy()[row_indices[query]]
                )
                probes = batch.take(row_indices[query[is_later]])
                is_probe = np.ones(probes.num_rows, bool)
                yield ranges[leaf[is_later]], is_probe, probes["table_no"], probes[
                    "code"
                ], probes["fingerprint"]


def _find_edges_in_range(batches: Batches, max_distance: int) -> Iterator[Edges]:
    """Index a range's local entries, which must come first, then find matches for local entries and probes."""
    buffered_batches = []
    entries_by_table = defaultdict(list)
    for batch in batches:
        buffered_batches.append(batch)
        local_entries = batch.filter(pc.invert(batch["visitor"]))
        for table, row_indices, codes in _group_by_table(local_entries):
            entries_by_table[table].append(
                (codes, local_entries["fingerprint"].to_numpy()[row_indices])
            )
        if local_entries.num_rows < batch.num_rows:
            break

    indexes = {}
    for table, parts in entries_by_table.items():
        codes, fingerprints = map(np.concatenate, zip(*parts))
        order = np.argsort(gray_rank(codes))
        indexes[table] = GrayIndex(codes[order], codes[order]), fingerprints[order]

    for batch in chain(buffered_batches, batches):
        for table, row_indices, codes in _group_by_table(batch):
            index, indexed_fingerprints = indexes[table]
            query_fingerprints = batch["fingerprint"].to_numpy()[row_indices]
            for query, leaf in index.search(
                codes, max_distance, _leading_block_mask(max_distance)
            ):
                is_distinct = query_fingerprints[query] != indexed_fingerprints[leaf]
                yield query_fingerprints[query[is_distinct]], indexed_fingerprints[
                    leaf[is_distinct]
                ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, range_entries: int = RANGE_ENTRIES
) -> DataFrame:
    """Return edges that connect fingerprints within Hamming distance `max_distance`, directly or transitively.

    Each task reduces its matching pairs to spanning edges, so the full set of pairs is never written.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    entries = materialize_to_scratch(
        _build_table_entries(fingerprints, max_distance), "simhash-tables"
    )
    key = col("key")
    suffix_bits = _RANK_BITS - _block_bits(max_distance)
    histogram = KeyHistogram(entries, key, lit(1))
    n_ranges = histogram.ranges_needed(range_entries)
    boundaries = [
        splitter.key
        for splitter in histogram.splitters(
            n_ranges, tolerance=0.25, group_bits=suffix_bits
        )
    ]

    entries = entries.withColumn("range_no", count_below(key, boundaries))
    block_first_range = count_below(key.bitwiseAND(-(2**suffix_bits)), boundaries)
    block_last_range = count_below(key.bitwiseOR(2**suffix_bits - 1), boundaries)
    overflow_groups = entries.filter(block_first_range < col("range_no")).groupBy(
        "table_no", "range_no"
    )
    summaries = sorted(overflow_groups.agg(bit_and("code"), bit_or("code")).collect())
    route = partial(
        _route_probes,
        summaries=np.array(summaries, np.int64).reshape(-1, 4),
        max_distance=max_distance,
    )

    partitioned_df = (
        entries.select(
            "range_no", lit(False).alias("visitor"), "table_no", "code", "fingerprint"
        )
        .union(
            map_partitions(
                entries.filter(block_last_range > col("range_no")),
                route,
                _PARTITIONED_ENTRIES_SCHEMA,
            )
        )
        .repartitionById(n_ranges, "range_no")
        .sortWithinPartitions("visitor")
    )
    return map_partitions(
        partitioned_df,
        lambda batches: contract_edges(_find_edges_in_range(batches, max_distance)),
        EDGES_SCHEMA,
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    A shingle is `shingle_words` ASCII-lowercased words, or the whole text if it is shorter.
    Returns one row per input row: doc_id, fingerprint (a signed 64-bit integer), component_id (the
    smallest id in the component), kept (whether this is the document with that id) and text_hash.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. A bit set in exactly
    half of the shingle hashes is 0. Duplicate rows get the same result, and component_id is null only
    if every id in the component is null. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = map_rows(
        select_id_and_text(docs).select("doc_id", text_hash(), text_bytes()),
        lambda doc_id, row_hash, text: [
            (doc_id, row_hash, compute_simhash(text, shingle_words))
        ],
        "doc_id long, text_hash long, fingerprint long",
    )
    fingerprints = materialize_to_scratch(fingerprints, "simhashes")
    roots = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )

    row_key = struct("doc_id", "text_hash")
    flagged_df = lookup_join(
        members, members.groupBy("root").agg(F.min(row_key).alias("first")), "root"
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (row_key == col("first")).alias("kept"),
        "text_hash",
    )
    return restore_null_ids(flagged_df, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to one row per `find_near_duplicates` component, preserving all columns."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
