import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory for multi-partition (doc_id, text) DataFrames, with extra columns to test name collisions."""

    def create_documents(rows: list[tuple]) -> DataFrame:
        return frame(SCHEMA, rows).select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        )

    return create_documents


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd_rows(request) -> list[tuple]:
    """Provide edge-case rows (nulls, blank and very long texts, ties, duplicates) or an empty input."""
    return request.param
