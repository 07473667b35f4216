"""Remove passages that already occur in an earlier document, using Aho-Corasick matching.

Recurring passages are extracted from their source documents and distributed across shards, and
each shard is compiled into one automaton of bounded size. Scanning every document against every
shard would be quadratic in the corpus size, so each document is streamed, section by section,
through only the shards whose passages share a fingerprint with it. The automata match the actual
words, so a fingerprint match alone never removes text.
"""

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, count, expr, struct

from tillhouse.llm.documents import (
    select_id_and_text,
    text_bytes,
    text_hash,
    restore_null_ids,
)
from tillhouse.llm.recurring_passages import (
    BUCKET_TEXT_BYTES,
    POSITION_BITS,
    SECTION_WINDOWS,
    find_recurrences,
    first_word_offset,
)
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_groups,
    map_rows,
    rows_in,
)
from tillhouse.operators.frames import shuffle_partitions
from tillhouse.operators.joins import lookup_join

SHARD_WORDS = 100_000
_PROBES_PER_REPLICA = 128
_MAX_WORD_BYTES = 64
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_ROW_KEY = ["doc_id", "first_word"]
_EXCERPTS_SCHEMA = "shard long, is_passage boolean, doc_id long, text_hash long, start long, excerpt binary"
_OCCURRENCES_SCHEMA = "doc_id long, text_hash long, start long, stop long"
_TRIMMED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"


def _build_excerpt_requests(
    recurrences: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """List the excerpts that the shards need from each document: passages to compile and sections to search.

    To limit skew, a frequently probed passage is replicated to several shards, which split its probes.
    """
    n_words = recurrences.agg(F.sum(col("n_windows") + window - 1)).first()[0] or 0
    n_shards = max(
        math.ceil(n_words / shard_words), shuffle_partitions(recurrences.sparkSession)
    )
    probes = recurrences.withColumn(
        "origin", expr(f"xxhash64(source_id, source_start div {SECTION_WINDOWS})")
    )
    replica_counts = probes.groupBy("origin").agg(
        ceil(count("*") / _PROBES_PER_REPLICA).alias("n_copies")
    )
    shard_expr = f"pmod(xxhash64(origin, pmod(xxhash64(doc_id, section), n_copies)), {n_shards}) AS shard"
    unpivot_expr = f"""stack(2,
        source_id, true, source_start, n_windows,
        doc_id, false, section * {SECTION_WINDOWS}, bigint({SECTION_WINDOWS})
    ) AS (doc_id, is_passage, position, n_windows)"""
    return (
        lookup_join(probes, replica_counts, "origin")
        .selectExpr("*", shard_expr)
        .selectExpr("shard", unpivot_expr)
        .withColumn("start", col("position") % 2**POSITION_BITS)
        .groupBy("doc_id", expr("position - start AS first_word"))
        .agg(
            collect_set(struct("shard", "is_passage", "start", "n_windows")).alias(
                "requests"
            )
        )
    )


def _encode_words(words: list[bytes]) -> bytes:
    """Join words with a space on both sides of each, hashing long words to limit the trie depth."""
    if max(map(len, words)) > _MAX_WORD_BYTES:
        words = [
            (
                word
                if len(word) <= _MAX_WORD_BYTES
                else b"\t" + hashlib.sha256(word).hexdigest().encode()
            )
            for word in words
        ]
    return b" ".join([b"", *words, b""])


def _cut_excerpts(
    doc_id: int, row_hash: int, text: bytes, requests: list[dict], window: int
) -> Iterator[tuple]:
    words = text.split()
    for shard, is_passage, start, n_windows in map(dict.values, requests):
        excerpt = words[start : start + n_windows + window - 1]
        if len(excerpt) >= window:
            yield shard, is_passage, doc_id, row_hash, start, _encode_words(excerpt)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _find_passages_in_shard(batches: Batches) -> Iterator[Columns]:
    """Compile a shard's passages into an automaton and scan its sections. Latin-1 maps each byte to one character."""
    excerpts = pa.Table.from_batches(batches)
    passages = excerpts.filter(excerpts["is_passage"]).sort_by(
        [("doc_id", "descending")]
    )
    sections = excerpts.filter(pc.invert(excerpts["is_passage"]))

    automaton = ahocorasick.Automaton()
    # Duplicate passages overwrite earlier entries, so the descending sort keeps the smallest source id.
    for source_id, passage in rows_in(passages.select(["doc_id", "excerpt"])):
        automaton.add_word(passage.decode("latin-1"), (source_id, len(passage)))
    automaton.make_automaton()

    occurrences = []
    for doc_id, row_hash, start, section in rows_in(
        sections.drop_columns(["shard", "is_passage"])
    ):
        matches = automaton.iter(section.decode("latin-1"))
        byte_spans = (
            (end + 1 - length, end)
            for end, (source_id, length) in matches
            if source_id < doc_id
        )
        for span in _merge_spans(byte_spans):
            occurrences.append(
                (
                    doc_id,
                    row_hash,
                    *(start + section.count(b" ", 0, offset) for offset in span),
                )
            )
    return rows_to_columns(occurrences)


def _remove_spans(
    doc_id: int, row_hash: int, text: bytes, spans: list[dict] | None, keep_layout: bool
) -> Iterator[tuple]:
    removed_spans = _merge_spans(
        (span["start"], span["stop"])
        for span in spans or ()
        if span["text_hash"] == row_hash
    )
    words = _WORD_AND_SPACE.findall(text) if keep_layout else text.split()
    bounds = [0, *chain.from_iterable(removed_spans), len(words)]
    kept_words = list(
        chain.from_iterable(
            words[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    )
    indent = text[: len(text) - len(text.lstrip())]
    deduplicated_text = (
        indent + b"".join(kept_words) if keep_layout else b" ".join(kept_words)
    )
    yield doc_id, deduplicated_text, len(words), len(words) - len(
        kept_words
    ), removed_spans


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    keep_layout: bool = True,
    shard_words: int = SHARD_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are compared without normalization, and always against the original input. Returns one row
    per input row: doc_id, text, n_words, n_removed, and the `removed` spans of word positions. With
    `keep_layout`, each remaining word keeps its trailing whitespace; otherwise words are joined by
    single spaces. Each automaton is limited to about `shard_words` words.

    Nothing is removed from a text that is null, empty or shorter than the window. Duplicates within
    a document, or between rows that share an id, are preserved. Null ids sort last. Empty input
    returns no rows, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_id_and_text(docs).select("*", first_word_offset(text_hash()))
    doc_columns = ["doc_id", text_hash(), text_bytes()]
    requests = _build_excerpt_requests(
        find_recurrences(texts, window, bucket_text_bytes), window, shard_words
    )

    docs_with_requests = lookup_join(texts, requests, _ROW_KEY).select(
        *doc_columns, "requests"
    )
    excerpts = map_rows(
        docs_with_requests, partial(_cut_excerpts, window=window), _EXCERPTS_SCHEMA
    )
    occurrences = map_groups(
        excerpts, ["shard"], _find_passages_in_shard, _OCCURRENCES_SCHEMA
    )

    occurrences_by_row = occurrences.groupBy(
        "doc_id", first_word_offset(col("text_hash"))
    )
    spans = occurrences_by_row.agg(
        collect_set(struct("text_hash", "start", "stop")).alias("spans")
    )
    docs_with_spans = lookup_join(texts, spans, _ROW_KEY, "left").select(
        *doc_columns, "spans"
    )
    return restore_null_ids(
        map_rows(
            docs_with_spans,
            partial(_remove_spans, keep_layout=keep_layout),
            _TRIMMED_SCHEMA,
        )
    )
