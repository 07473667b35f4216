"""Expected values in this file were calculated by hand from `small_star`."""

from decimal import Decimal

import pytest

from tests import small_star
from tests.helpers import day, collect_sorted_rows
from tillhouse.plans import queries
from tillhouse.plans.cleaning import Cleaning
from tillhouse.plans.warehouse import DerivedWarehouse
from tillhouse.sources.lake import SILVER, Lake
from tillhouse.sources.parquet import read_raw_star

AS_OF = day("2024-06-30")


def test_approx_median_imputes_only_missing_prices(spark, small_folder):
    first, second, third = collect_sorted_rows(
        queries.approx_median_price(spark, small_folder)
    )
    assert (first, second) == (("p-1", 1000, False), ("p-2", 2000, False))
    assert third in [("p-3", 600, True), ("p-3", 1000, True)]


def test_dropped_duplicate_does_not_replace_orphan(spark, tmp_path):
    sales = [
        ("s-1", "2023-01-01", "st-9", "p-1", "1"),
        ("s-1", "2023-01-02", "st-1", "p-1", "1"),
    ]
    assert queries.silver_sales(
        spark, small_star.write_exports(tmp_path, sales=sales)
    ).isEmpty()


def test_revenue_is_exact_at_max_price_and_quantity(spark, tmp_path):
    folder = small_star.write_exports(
        tmp_path,
        products=[("p-1", "dear", "cat-1", None, "9999999999.99")],
        sales=[(f"s-{n}", None, "st-1", "p-1", "2147483647") for n in range(3)],
    )
    stores_df = DerivedWarehouse(Cleaning(read_raw_star(spark, folder))).stores
    assert collect_sorted_rows(stores_df, "total_store_revenue")[0] == (
        Decimal("9999999999.99") * 2147483647 * 3,
    )


def test_lake_write_rejects_schema_mismatch(spark, frame, tmp_path):
    with pytest.raises(TypeError, match="category_name"):
        Lake(spark, str(tmp_path)).write(
            SILVER, "category", frame("category_id string", [])
        )
