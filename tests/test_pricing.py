"""Test paid prices, promotions and list prices on synthetic sales. Product p-1 lists at 1,000 and p-2 at 2,000."""

import math
from datetime import timedelta

import pytest

from tests import small_star
from tests.helpers import approx_rows, day, collect_sorted_rows, write_parquet
from tillhouse.analytics.queries import price_elasticity, store_markdowns
from tillhouse.models.queries import offer_impact
from tillhouse.plans.queries import gold_paid_sales
from tillhouse.schema import PROMOTIONS_SCHEMA, SALE_PRICES_SCHEMA


def test_sale_line_uses_lowest_price_and_first_matching_promotion(spark, tmp_path):
    sale_prices = [
        ("S-1 ", "p-1", "$900.50"),
        ("s-1", "p-1", "950"),
        ("s-1", "p-2", "void"),
        ("s-2", "p-2", "0"),
    ]
    jan_1 = day("2023-01-01")
    jan_5 = day("2023-01-05")
    promotions = [
        (1, "in no store", jan_1, jan_5, [], None),
        (2, "ends before it starts", jan_5, jan_1, None, None),
        (3, "in one store", jan_1, jan_5, [" ST-2", None, "st-2"], ["p-2", "P-2"]),
        (4, "on one product", jan_1, jan_1, None, ["P-1"]),
        (5, "everywhere", jan_1, jan_5, None, None),
    ]
    folder = small_star.write_exports(tmp_path)
    write_parquet(tmp_path / "raw_sale_prices.parquet", SALE_PRICES_SCHEMA, sale_prices)
    write_parquet(tmp_path / "raw_promotions.parquet", PROMOTIONS_SCHEMA, promotions)
    assert [
        row[:2] + row[6:] for row in collect_sorted_rows(gold_paid_sales(spark, folder))
    ] == [
        ("s-1", "p-1", 900.5, 0, 1801, 199, 4),
        ("s-1", "p-2", 2000, 1, 2000, 0, 5),
        ("s-2", "p-2", 0, 0, 0, -2000, 3),
        ("s-3", "p-3", 800, 1, 0, 0, None),
        ("s-4", "p-1", 1000, 1, 1000, 0, None),
    ]


def test_elasticity_controls_for_weekday_and_month(spark, tmp_path):
    # Halving the price quadruples units sold in both months, although March has much higher volume.
    daily_sales = [
        ("01-02", 1000, 1),
        ("01-09", 500, 4),
        ("01-16", 250, 16),
        ("03-06", 1000, 50),
        ("03-13", 500, 200),
    ]
    sales = [
        (date, f"2023-{date}", "st-1", "p-1", str(units))
        for date, _, units in daily_sales
    ]
    sale_prices = [(date, "p-1", str(price)) for date, price, _ in daily_sales]
    folder = small_star.write_exports(
        tmp_path, sales=[*sales, ("once", "2023-01-02", "st-1", "p-2", "1")]
    )
    write_parquet(
        tmp_path / "raw_sale_prices.parquet",
        SALE_PRICES_SCHEMA,
        [*sale_prices, ("once", "p-2", "9")],
    )
    assert collect_sorted_rows(price_elasticity(spark, folder)) == [
        (
            "cat-1",
            5,
            pytest.approx(-2),
            pytest.approx(0, abs=1e-6),
            pytest.approx(math.pow(0.95, -1) - 1),
        ),
        ("cat-2", 1, None, None, None),
    ]


def test_markdowns_exclude_promotional_discounts(spark, tmp_path):
    prices = {
        "2023-01-01": "800",
        "2023-01-02": "950",
        "2023-01-03": "1000",
        "2023-01-04": "1100",
        "2023-01-05": None,
    }
    folder = small_star.write_exports(
        tmp_path, sales=[(date, date, "st-1", "p-1", "2") for date in prices]
    )
    write_parquet(
        tmp_path / "raw_sale_prices.parquet",
        SALE_PRICES_SCHEMA,
        [(d, "p-1", prices[d]) for d in prices],
    )
    jan_1 = day("2023-01-01")
    write_parquet(
        tmp_path / "raw_promotions.parquet",
        PROMOTIONS_SCHEMA,
        [(1, "", jan_1, jan_1, None, None)],
    )
    assert collect_sorted_rows(store_markdowns(spark, folder)) == approx_rows(
        ("st-1", 4, 1, 1, 8000, 400, 100, 1 / 3)
    )


def test_offer_uplift_is_measured_against_control_sales(spark, tmp_path):
    # All sales triple on March 1. Product p-1 in st-1 sells five extra units, then one fewer the next day.
    offer_date = day("2023-03-01")
    deltas = {("2023-03-01", "st-1", "p-1"): 5, ("2023-03-02", "st-1", "p-1"): -1}
    sales = [
        (f"{date}-{store}-{n}", date, store, product, "1")
        for date in (str(offer_date + timedelta(offset)) for offset in range(-40, 100))
        for store in ("st-1", "st-2")
        for product in ("p-1", "p-2")
        for n in range(
            (6 if date == str(offer_date) else 2)
            + deltas.get((date, store, product), 0)
        )
    ]
    later_date = day("2023-05-01")
    promotions = [
        (1, "works", offer_date, offer_date, ["ST-1"], ["p-1", " P-1"]),
        (2, "flops", later_date, later_date, ["st-2"], None),
        (3, "chain-wide", offer_date, offer_date, None, None),
        (4, "draft", later_date, offer_date, ["st-2"], None),
    ]
    folder = small_star.write_exports(tmp_path, sales=sales)
    write_parquet(tmp_path / "raw_promotions.parquet", PROMOTIONS_SCHEMA, promotions)
    effective_offer, ineffective_offer = collect_sorted_rows(
        offer_impact(spark, folder)
    )
    assert effective_offer[3:] == pytest.approx(
        (11_000, 6000, 5000, 1000, 4000, 0), abs=0.01
    )
    assert ineffective_offer[3:] == pytest.approx((6000, 6000, 0, 0, 0, 0), abs=0.01)
