"""Tests for growth reports on synthetic sales data. Product p-1 costs 1,000 and p-3 costs 800."""

from tests import small_star
from tests.helpers import day, collect_sorted_rows
from tillhouse.analytics import queries


def make_sales_rows(*lines: tuple) -> list[tuple]:
    return [(f"s-{index}", *line) for index, line in enumerate(lines)]


def test_new_stores_add_to_revenue_but_not_to_like_for_like_growth(spark, tmp_path):
    sales = make_sales_rows(
        ("2022-02-01", "st-1", "p-1", "1"),
        ("2022-03-01", "st-1", "p-1", "4"),
        ("2023-03-01", "st-1", "p-1", "5"),
        ("2022-03-31", "st-2", "p-1", "1"),
        ("2023-03-01", "st-2", "p-1", "30"),
    )
    monthly_rows = collect_sorted_rows(
        queries.like_for_like_growth(
            spark, small_star.write_exports(tmp_path, sales=sales)
        )
    )
    assert monthly_rows == [
        ("EU", day("2022-02-01"), 1, 1000, 0, 0, 0, None),
        ("EU", day("2022-03-01"), 2, 5000, 0, 0, 0, None),
        ("EU", day("2023-03-01"), 2, 35_000, 1, 5000, 4000, 0.25),
    ]


def test_revenue_bridge_separates_range_volume_and_mix_effects(spark, tmp_path):
    prices = {"dear": "100", "cheap": "20", "new": "7", "old": "3"}
    exports_dir = small_star.write_exports(
        tmp_path,
        products=[
            (product_id, "", "cat-1", None, price)
            for product_id, price in prices.items()
        ],
        sales=make_sales_rows(
            ("2022-12-31", "st-1", "dear", "1"),
            ("2022-12-31", "st-1", "cheap", "3"),
            ("2022-12-31", "st-1", "old", "1"),
            ("2023-01-01", "st-1", "dear", "4"),
            ("2023-01-01", "st-1", "cheap", "2"),
            ("2023-01-01", "st-1", "new", "1"),
            (None, "st-1", "old", "50"),
        ),
    )
    assert collect_sorted_rows(queries.revenue_bridge(spark, exports_dir)) == [
        ("cat-1", 2023, 163, 7, -3, 80, 200, 447)
    ]


def test_like_for_like_growth_excludes_store_closing_month(spark, tmp_path):
    dates = ["2022-01-15", "2022-03-15", "2023-03-01"]
    sales = [(date, "st-1", "p-1", "30") for date in [*dates, "2023-04-15"]]
    sales += [
        (date, "st-2", "p-1", units)
        for date, units in zip(dates, ["30", "30", "1"], strict=True)
    ]
    growth_df = queries.like_for_like_growth(
        spark, small_star.write_exports(tmp_path, sales=make_sales_rows(*sales))
    )
    assert collect_sorted_rows(
        growth_df.filter("month_start = '2023-03-01'"),
        "n_stores",
        "comparable_stores",
        "growth",
    ) == [(2, 1, 0)]


def test_revenue_bridge_includes_new_and_discontinued_categories(spark, tmp_path):
    sales = make_sales_rows(
        ("2022-05-01", "st-1", "p-1", "100"), ("2023-05-01", "st-1", "p-2", "3")
    )
    assert collect_sorted_rows(
        queries.revenue_bridge(spark, small_star.write_exports(tmp_path, sales=sales))
    ) == [
        ("cat-1", 2023, 100_000, 0, -100_000, 0, 0, 0),
        ("cat-2", 2023, 0, 6000, 0, 0, 0, 6000),
    ]


def test_monthly_growth_requires_positive_revenue_exactly_one_or_twelve_months_prior(
    spark, tmp_path
):
    units_by_date = {
        "2022-02-10": "4",
        "2023-01-10": "-1",
        "2023-02-10": "5",
        "2023-03-10": "10",
        "2023-05-10": "1",
    }
    exports_dir = small_star.write_exports(
        tmp_path,
        sales=make_sales_rows(
            *[(d, "st-1", "p-1", n) for d, n in units_by_date.items()]
        ),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            queries.monthly_category_growth(spark, exports_dir)
        )[2:]
    ] == [
        (5000, -1000, 4000, None, 0.25),
        (10_000, 5000, None, 1, None),
        (1000, None, None, None, None),
    ]
