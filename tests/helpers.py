"""Shared test helpers."""

from collections.abc import Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import FILE_DELIVERIES_SCHEMA, LANDED_LINES_SCHEMA

day = date.fromisoformat


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted_rows((table.select(*columns) if columns else table).collect())


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap the floats in expected rows with `pytest.approx` to tolerate rounding error."""
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def write_landing_files(
    output_dir: Path, files: dict[str, list[str]], deliveries: Sequence[tuple] = ()
) -> None:
    """Write the landed CSV lines and the file delivery log as Parquet."""
    line_rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    write_parquet(output_dir / "raw_csv_lines.parquet", LANDED_LINES_SCHEMA, line_rows)
    delivery_rows = [
        (name, arrival_date and day(arrival_date)) for name, arrival_date in deliveries
    ]
    write_parquet(
        output_dir / "raw_file_deliveries.parquet",
        FILE_DELIVERIES_SCHEMA,
        delivery_rows,
    )


def write_parquet(path: Path, schema: StructType, rows: list[tuple]) -> None:
    """Write one Parquet file without Spark."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def executed_plan(table: DataFrame) -> str:
    """Execute the query and return the final adaptive (AQE) physical plan."""
    table.collect()
    plan_text = table._jdf.queryExecution().executedPlan().toString()
    # Subqueries have initial plans too, but only the top-level query's header is unindented.
    return plan_text.partition("\n+- == Initial Plan ==")[0]


def get_shuffle_exchanges(table: DataFrame) -> list:
    """Return the shuffle Exchange nodes in the initial physical plan, excluding subqueries."""
    exchanges = []
    stack = [table._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        exchanges += [node] * (node.nodeName() == "Exchange")
    return exchanges


def shuffled_rows(table: DataFrame) -> int:
    """Execute the query and return the number of shuffle records written, excluding subqueries."""
    return sum_shuffle_metric(table, "shuffleRecordsWritten")


def sum_shuffle_metric(table: DataFrame, metric: str) -> int:
    """Execute the query and sum a metric across its shuffle exchanges, excluding subqueries."""
    table.collect()
    metric_by_exchange = {}
    stack = [table._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            metric_by_exchange[node.id()] = node.metrics().apply(metric).value()
    return sum(metric_by_exchange.values())


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet path under the directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
