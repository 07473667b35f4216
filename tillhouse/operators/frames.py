"""Helpers for creating, combining and sizing DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A mapping that creates each DataFrame on first access, so a job opens only the tables it reads."""

    def __init__(self, names: Iterable[str], factory: Callable[[str], DataFrame]):
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._define = factory

    def __getitem__(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            self._tables[name] = self._define(name)
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(tables: Tables, label_column: str) -> DataFrame:
    """Union tables, prepending a column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. It does not account for rows added by an explode."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
