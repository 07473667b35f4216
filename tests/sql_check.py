"""Compare a Spark result with the same result computed by DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in the directory registered as a view of the same name."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))
    finally:
        connection.close()


def _normalize_for_comparison(table: pa.Table, keep_order: bool) -> pa.Table:
    table = pa.table(
        {
            name: (
                pc.binary_join(column, "|") if pa.types.is_list(column.type) else column
            )
            for name, column in zip(table.column_names, table.columns, strict=True)
        }
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        table
        if keep_order
        else table.sort_by([(field.name, "ascending") for field in sort_fields])
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, keep_order: bool = False
) -> None:
    """Assert that column names, types and values match, allowing for floating-point rounding error."""
    actual = _normalize_for_comparison(actual, keep_order)
    expected = _normalize_for_comparison(expected, keep_order)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-10,
                atol=1e-7,
                err_msg=name,
            )
        elif not actual_column.equals(expected_column):
            assert actual_column.to_pylist() == expected_column.to_pylist(), name


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, keep_order: bool = False
) -> None:
    """Assert that the DataFrame matches the result of running the SQL on the directory's tables."""
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir), keep_order)
