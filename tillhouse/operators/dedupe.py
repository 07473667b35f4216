"""Deduplicate rows and keys. Hot keys are reduced map-side before the shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from tillhouse.functions.names import quoted
from tillhouse.operators.frames import shuffle_partitions

_COPIES_PER_CHUNK = 10_000


def count_copies(rows: DataFrame, count_as: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count. Nulls compare as equal."""
    return (
        rows.groupBy(*map(quoted, rows.columns)).count().toDF(*rows.columns, count_as)
    )


def expand_copies(rows: DataFrame, count_column: str = "copies") -> DataFrame:
    """Repeat each row by its count, inverting `count_copies`. Large counts are split across tasks."""
    copies = col(count_column)
    chunk_starts = sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK))
    chunk_size = least(copies - col("_start"), lit(_COPIES_PER_CHUNK)).cast("int")
    # Chunks are tiny until exploded, so set an explicit partition count to stop AQE from coalescing them.
    n_partitions = shuffle_partitions(rows.sparkSession)
    return (
        rows.filter(copies > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(n_partitions, "_start", *map(quoted, rows.columns))
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_column, "_start", "_copy")
    )


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, sorting ascending by `order` and then the other columns, nulls last.

    The result is independent of row order and partitioning, so task retries are deterministic.
    If set, `count_as` names an extra column holding the number of input rows per key.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    sort_key = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in sort_columns
    )
    agg_exprs = [expr(f"min(struct({sort_key})) AS _kept")]
    select_exprs = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}"
        for name in rows.columns
    ]
    if count_as:
        agg_exprs.append(count("*").alias(count_as))
        select_exprs.append(quoted(count_as))
    return rows.groupBy(*map(quoted, keys)).agg(*agg_exprs).selectExpr(*select_exprs)


def deduplicate_within_batches(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle or any state.

    A hot key is reduced to roughly one row in thousands. If `order` is given, each batch is first
    sorted ascending by those columns, nulls last.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if order:
                batch = batch.sort_by([(name, "ascending") for name in order])
            indexed = pa.table(batch).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key of a stream, from the first micro-batch that contains the key.

    On its own, `dropDuplicates` would shuffle every duplicate of a key to the task that holds its state.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))
