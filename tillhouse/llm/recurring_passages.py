"""Find passages that recur across documents by fingerprinting every sliding window of words.

Windows are bucketed by fingerprint, and each duplicate is linked to an occurrence in a document
with a smaller id. Consecutive links are then merged into passages. There is a window for nearly
every word in the corpus, so they are shuffled as packed blocks of about ten bytes per window.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftleft, shiftrightunsigned, when

from tillhouse.llm.arrays import mix64, find_run_boundaries
from tillhouse.llm.documents import NULL_ID_SENTINEL, text_bytes
from tillhouse.llm.storage import materialize_to_scratch
from tillhouse.llm.tasks import Batches, Columns, chunks, map_groups, map_partitions
from tillhouse.llm.words import Words
from tillhouse.operators.frames import shuffle_partitions

SECTION_WINDOWS = 256
POSITION_BITS = 32
BUCKET_TEXT_BYTES = 4 << 20

# A block is a matrix with a column per record and a row per field. Field indices and counts follow.
_DOC, _START, _HASH = range(3)
_WINDOW_FIELDS, _LINK_FIELDS = 3, 4
_BLOCKS_SCHEMA = "bucket int, linked boolean, block binary"
_RECURRENCES_SCHEMA = (
    "doc_id long, section long, source_id long, source_start long, n_windows long"
)


def first_word_offset(row_hash: Column) -> Column:
    """Return the base offset for a row's word positions, which is 0 unless the row has a null id.

    Rows with null ids may be a large part of a corpus. Each gets its own range of positions,
    derived from its `text_hash`, so that they aren't all treated as one document.
    """
    offset = shiftleft(shiftrightunsigned(row_hash, POSITION_BITS + 1), POSITION_BITS)
    return (
        when(col("doc_id") == NULL_ID_SENTINEL, offset).otherwise(0).alias("first_word")
    )


def _serialize_blocks(
    records: np.ndarray, partition_keys: np.ndarray, n_buckets: int
) -> Columns:
    """Serialize records into one block per bucket, split into byte planes so small values compress well."""
    buckets = (partition_keys.view(np.uint64) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_boundaries(buckets[order])
    planes = records.take(order, axis=1)[:, :, None].view(np.uint8).transpose(0, 2, 1)
    blocks = [
        np.ascontiguousarray(planes[:, :, start:stop]).tobytes()
        for start, stop in pairwise(bounds)
    ]
    return (
        buckets[order[bounds[:-1]]],
        [len(records) == _LINK_FIELDS] * len(blocks),
        blocks,
    )


def _serialize_links(links: np.ndarray, n_buckets: int) -> Columns:
    return _serialize_blocks(
        links,
        mix64(mix64(links[_DOC]).view(np.int64) + links[_START] // SECTION_WINDOWS),
        n_buckets,
    )


def _deserialize_blocks(blocks: pa.Array, n_fields: int) -> np.ndarray:
    parts = [
        np.frombuffer(block, np.uint8).reshape(n_fields, 8, -1)
        for block in blocks.to_pylist()
    ]
    planes = np.concatenate([np.empty((n_fields, 8, 0), np.uint8), *parts], axis=2)
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[:, :, 0]


def _link_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of each fingerprint's lowest-id document, and links to it from the other documents.

    A link is (doc, start, source doc, source start). Any document with a lower id is a valid
    source, so this can be applied incrementally to subsets of the windows.
    """
    order = np.argsort(windows[_HASH])
    group_sizes = np.diff(find_run_boundaries(windows[_HASH][order]))
    duplicate_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    duplicate_idx = duplicate_idx[
        np.lexsort([windows[field][duplicate_idx] for field in (_START, _DOC, _HASH)])
    ]
    bounds = find_run_boundaries(windows[_HASH][duplicate_idx])
    source_idx = np.repeat(duplicate_idx[bounds[:-1]], np.diff(bounds))
    in_later_doc = windows[_DOC][duplicate_idx] != windows[_DOC][source_idx]
    links = np.concatenate(
        [
            windows[:_HASH, duplicate_idx[in_later_doc]],
            windows[:_HASH, source_idx[in_later_doc]],
        ]
    )
    return np.delete(windows, duplicate_idx[in_later_doc], axis=1), links


def _partition_windows(
    batches: Batches, window: int, n_buckets: int
) -> Iterator[Columns]:
    """Bucket windows by hash. Duplicates are linked map-side, so a hot passage is emitted once per chunk."""
    for chunk in chunks(batches):
        hashes, rows, starts = Words(chunk["text"].to_pylist()).windows(window)
        starts = starts + chunk["first_word"].to_numpy()[rows]
        windows, links = _link_duplicate_windows(
            np.array([chunk["doc_id"].to_numpy()[rows], starts, hashes.view(np.int64)])
        )
        yield _serialize_blocks(windows, windows[_HASH], n_buckets)
        yield _serialize_links(links, n_buckets)


def _link_bucket(batches: Batches, n_buckets: int) -> Iterator[Columns]:
    unlinked = np.empty((_WINDOW_FIELDS, 0), np.int64)
    for batch in batches:
        yield batch.filter(batch["linked"]).columns
        new_windows = _deserialize_blocks(
            batch["block"].filter(pc.invert(batch["linked"])), _WINDOW_FIELDS
        )
        unlinked, links = _link_duplicate_windows(
            np.concatenate([unlinked, new_windows], axis=1)
        )
        yield _serialize_links(links, n_buckets)


def _merge_consecutive_links(batches: Batches) -> Iterator[Columns]:
    """Merge links that are consecutive in both documents, within one section of the later document."""
    links = np.concatenate(
        [_deserialize_blocks(batch["block"], _LINK_FIELDS) for batch in batches], axis=1
    )
    doc, start, source, source_start = links
    doc, start, source, source_start = links[
        :, np.lexsort([start, start - source_start, source, doc])
    ]
    section = start // SECTION_WINDOWS
    gaps = np.cumsum(np.diff(start, prepend=0) > 1)
    bounds = find_run_boundaries(doc, source, start - source_start, section, gaps)
    first, last = bounds[:-1], bounds[1:] - 1
    runs = [
        doc[first],
        section[first],
        source[first],
        source_start[first],
        start[last] - start[first] + 1,
    ]
    yield np.ascontiguousarray(np.unique(runs, axis=1))


def find_recurrences(
    texts: DataFrame, window: int, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Find candidate recurring passages in rows from `select_id_and_text` with a `first_word_offset` column.

    Each output row means that `n_windows` consecutive windows, starting at word `source_start` of
    document `source_id`, match the fingerprints of consecutive windows in a `section` of the later
    document `doc_id`. A section is `SECTION_WINDOWS` windows. Each task holds the windows for about
    `bucket_text_bytes` of text in memory at a time.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(n_bytes / bucket_text_bytes), shuffle_partitions(texts.sparkSession)
    )
    partition_fn = partial(_partition_windows, window=window, n_buckets=n_buckets)
    windows = map_partitions(
        texts.select("doc_id", "first_word", text_bytes()), partition_fn, _BLOCKS_SCHEMA
    )
    links = map_groups(
        windows, ["bucket"], partial(_link_bucket, n_buckets=n_buckets), _BLOCKS_SCHEMA
    )
    return materialize_to_scratch(
        map_groups(links, ["bucket"], _merge_consecutive_links, _RECURRENCES_SCHEMA),
        "recurrences",
    )
