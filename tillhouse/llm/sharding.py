"""Assign documents to shards of roughly equal byte size with a histogram sort, using only DataFrame functions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.documents import coalesce_doc_id, sanitize_text
from tillhouse.llm.histogram_sort import (
    RANGE_BYTES,
    KeyHistogram,
    array_literal,
    count_below,
)
from tillhouse.llm.storage import materialize_to_scratch

ROW_OVERHEAD_BYTES = 8
_ID_BITS = 26


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.005,
    seed: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and `slot` (its contiguous, zero-based index in the shard).

    The size is the text's UTF-8 byte length plus 8. Rows are ordered by a seeded hash of the text
    and then of the id, which randomizes the corpus order and keeps identical texts adjacent. A shard
    boundary deviates from its target by at most `tolerance` of a shard or half the largest row.
    Identical texts are split across shards only when needed to meet that bound, and never when
    they also share an id.

    Each shard is subdivided into range partitions of about `range_bytes`, one per task. The
    histogram provides each range's row offset, so computing the slots needs no second shuffle.

    All columns are preserved, except that existing size, shard or slot columns are replaced. A null
    text has size 8, null and duplicate ids are assigned like any others, and some shards are empty
    if there are fewer rows than shards.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text_key = shiftrightunsigned(
        xxhash64(lit(seed), sanitize_text(docs)), _ID_BITS + 1
    )
    id_key = shiftrightunsigned(
        xxhash64(lit(seed), coalesce_doc_id(docs)), 64 - _ID_BITS
    )
    keyed_df = docs.drop("size", "shard", "slot").select(
        struct("*").alias("row"),
        (shiftleft(text_key, _ID_BITS) + id_key).alias("key"),
        (octet_length(sanitize_text(docs)).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
    )

    histogram = KeyHistogram(
        materialize_to_scratch(keyed_df.drop("row"), "shard-keys"),
        col("key"),
        col("size"),
    )
    ranges_per_shard = math.ceil(histogram.ranges_needed(range_bytes) / n_shards)
    splitters = histogram.splitters(
        n_shards * ranges_per_shard, tolerance, group_bits=_ID_BITS
    )
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    index_in_range = (
        row_number().over(
            Window.partitionBy("range_no").orderBy("key", "row.doc_id", "size")
        )
        - 1
    )
    return (
        keyed_df.withColumn(
            "range_no",
            count_below(col("key"), [splitter.key for splitter in splitters]),
        )
        .repartitionById(len(slot_offsets), "range_no")
        .select(
            "row.*",
            "size",
            floor(col("range_no") / ranges_per_shard).cast("int").alias("shard"),
            (get(array_literal(slot_offsets), "range_no") + index_in_range).alias(
                "slot"
            ),
        )
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
