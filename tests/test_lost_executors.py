"""Test that results are unchanged after executor loss discards shuffle output and cached blocks."""

import pytest

from tests.helpers import simulate_executor_loss, collect_sorted_rows
from tillhouse.analytics.queries import product_revenue_concentration
from tillhouse.plans.queries import gold_sales, sales_upsert


@pytest.mark.parametrize(
    "query", [gold_sales, product_revenue_concentration, sales_upsert]
)
def test_result_is_unchanged_after_executor_loss(spark, data_dir, query):
    result_df = query(spark, str(data_dir / "sf0.001"))
    expected = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert expected and collect_sorted_rows(result_df) == expected
