"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from tests.helpers import day, executed_plan, get_shuffle_exchanges
from tillhouse.analytics import queries
from tillhouse.plans.queries import gold_warranty
from tillhouse.quality.profiles import profile_star


@pytest.mark.parametrize(
    "query", [queries.category_revenue, queries.early_failure_risk]
)
def test_report_scans_sales_once_without_python_udfs_or_cross_joins(
    spark, data_dir, query
):
    plan = executed_plan(query(spark, str(data_dir / "sf0.01")))
    assert (
        plan.count("ReadSchema: struct<sale_id:string,sale_date:string,store_id") == 1
    )
    for operator in ("Python", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in plan


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_dimensions_are_broadcast_only_under_the_size_threshold(
    spark, small_folder, set_conf, threshold, join
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = executed_plan(queries.demand_spikes(spark, small_folder))
    assert set(re.findall(r"\w+Join\b", plan)) == {join}


def test_profile_scans_sales_twice_without_joins(small_cleaning):
    plan = executed_plan(profile_star(small_cleaning.standardized))
    assert "Join" not in plan
    assert (
        len(
            re.findall(
                r"ReadSchema: struct<sale_id:string,(?:sale_date|store_id)", plan
            )
        )
        == 2
    )
    assert plan.count("FileScan") == 2 * 5


@pytest.mark.parametrize(
    "query", [gold_warranty, queries.early_failure_risk, queries.claim_rate_per_unit]
)
def test_only_claimed_lines_are_shuffled_by_product(
    spark, small_folder, set_conf, query
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    product_shuffles = [
        shuffle
        for shuffle in get_shuffle_exchanges(query(spark, small_folder))
        if re.findall(r"[a-z]+_id", shuffle.outputPartitioning().toString())
        == ["product_id"]
        and "sale_date" in shuffle.toString()
    ]
    assert product_shuffles
    for shuffle in product_shuffles:
        is_aggregated = "Aggregate" in shuffle.child().nodeName()
        assert is_aggregated or re.search(
            r"sale_id#\d+\], LeftSemi", shuffle.toString()
        )


@pytest.mark.parametrize(
    ("threshold", "first_step"), [("10m", "Join LeftSemi"), ("-1", "min(struct")]
)
def test_unclaimed_sales_are_filtered_before_deduplication_only_with_broadcast(
    small_cleaning, set_conf, threshold, first_step
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    sales_df = small_cleaning.of_claimed_sales().deduplicated["sales"]
    plan = sales_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"Join LeftSemi|min\(struct", plan)[-1] == first_step
