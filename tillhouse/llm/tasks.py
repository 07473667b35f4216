"""Run Python functions in Spark tasks over Arrow batches of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import find_run_boundaries
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]
Columns = Sequence

CHUNK_BYTES = 2 << 20
_MAX_BATCH_ROWS = 2000
_SUM_SLICE_SIZE = 4096
_package_recipients = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _package_recipients:
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    archive_path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, archive_path))
    _package_recipients.add(spark.sparkContext)


def batch_by_size(items: Iterable, size_func: Callable[..., int]) -> Iterator[list]:
    """Yield batches of consecutive items, limited to `_MAX_BATCH_ROWS` items and about `CHUNK_BYTES` each."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_func(item)
        if size >= CHUNK_BYTES or len(batch) == _MAX_BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks that exceed `max_bytes` of text by at most one row."""
    for batch in batches:
        row_sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in pairwise(
            find_run_boundaries(np.cumsum(row_sizes) // max_bytes)
        ):
            yield batch.slice(start, stop - start)


def _make_arrow_mapper(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
):
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return map_batches


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which yields columns matching `schema`."""
    return df.mapInArrow(_make_arrow_mapper(df, func, schema), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group through `func`, which yields columns matching `schema`."""
    return df.groupBy(*keys).applyInArrow(_make_arrow_mapper(df, func, schema), schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of rows to produce columns matching `schema`."""
    return map_partitions(df, lambda batches: map(func, chunks(batches)), schema)


def rows_in(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def _text_size(row: tuple) -> int:
    return sum(len(value) for value in row if isinstance(value, (bytes, str)))


def rows_to_columns(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Transpose rows into columns, one batch at a time."""
    return (list(zip(*batch)) for batch in batch_by_size(rows, _text_size))


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows with `func`, which takes a row's values as arguments and yields zero or more rows."""

    def map_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches):
            yield from rows_to_columns(
                result for row in rows_in(chunk) for result in func(*row)
            )

    return map_partitions(df, map_batches, schema)


def sum_over_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that `func` returns for each chunk, merging the tasks' partial sums by slice."""
    slice_schema = "start long, numbers binary"

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = np.ravel(sum(map(func, chunks(batches)))).astype(np.float64)
        if total.any():
            starts = range(0, total.size, _SUM_SLICE_SIZE)
            yield list(starts), [
                total[start : start + _SUM_SLICE_SIZE].tobytes() for start in starts
            ]

    def merge_partial_sums(batches: Batches) -> Iterator[Columns]:
        total = 0
        for batch in batches:
            start = batch["start"][0].as_py()
            total = sum(map(np.frombuffer, batch["numbers"].to_pylist()), total)
        yield [start], [total.tobytes()]

    result = np.zeros(shape)
    slice_sums = map_groups(
        map_partitions(df, compute_partial_sums, slice_schema),
        ["start"],
        merge_partial_sums,
        slice_schema,
    )
    for start, buffer in slice_sums.collect():
        result.ravel()[start : start + _SUM_SLICE_SIZE] = np.frombuffer(buffer)
    return result
