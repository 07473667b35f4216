"""Test the memory footprint of the promotion lookup. The sale lines and promotion calendar are synthetic."""

from tests.helpers import day, collect_sorted_rows
from tillhouse.operators import task_size
from tillhouse.plans import paid_prices
from tillhouse.schema import PROMOTIONS_SCHEMA


def test_overlapping_promotions_do_not_increase_daily_lookup_size(frame, monkeypatch):
    lookup_sizes = []
    original_lookup_join = paid_prices.lookup_join
    date = day("2023-01-01")

    def spy_lookup_join(df, lookup_df, on, how):
        if on == "sale_date":
            lookup_sizes.append(len(str(lookup_df.collect())))
        return original_lookup_join(df, lookup_df, on, how)

    monkeypatch.setattr(paid_prices, "lookup_join", spy_lookup_join)
    sales = [
        ("p", date, "st-1"),
        ("p", date, "st-3"),
        ("p", date, None),
        ("p", None, "st-1"),
    ]
    sales_df = frame("product_id string, sale_date date, store_id string", sales)
    for n_overlapping in (1, 200):
        promotions = [
            (n, "", date, date, ["st-1", "st-2"], None)
            for n in range(1, n_overlapping + 1)
        ]
        promotions += [
            (0, "", date, date, [None], None),
            (500, "", date, date, None, None),
        ]
        result_df = paid_prices.with_promotion(
            sales_df, frame(PROMOTIONS_SCHEMA, promotions)
        )
        assert [row[-1] for row in collect_sorted_rows(result_df)] == [
            1,
            500,
            500,
            None,
        ]
    assert lookup_sizes[0] == lookup_sizes[1]


def test_partition_count_scales_with_table_size(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partition_counts = [
        task_size.task_settings(spark.range(n_rows))[conf_key] for n_rows in (1, 2**26)
    ]
    assert partition_counts == [spark.conf.get("spark.sql.shuffle.partitions"), "128"]
