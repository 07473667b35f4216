"""Fault tolerance tests: results must be recomputable after losing all shuffle output and cached blocks."""

import pytest

from tests.helpers import simulate_executor_loss, collect_sorted_rows
from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_contents,
        queries.packed_pieces,
        queries.frequent_lines,
        queries.balanced_shards,
    ],
)
def test_recomputed_result_is_unchanged_after_executor_loss(spark, data_dir, query):
    result_df = query(spark, str(data_dir / "sf0.001"))
    initial_rows = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert initial_rows and collect_sorted_rows(result_df) == initial_rows
