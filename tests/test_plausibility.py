"""Test plausibility checks on cleaned rows, using synthetic data and hand-calculated expected values."""

import pytest

from tests import small_star
from tests.helpers import day, collect_sorted_rows
from tillhouse.quality import queries


def test_reports_sales_with_conflicting_dates_or_stores(spark, tmp_path):
    second_lines = {
        "fine": ("01-01-2023", "ST-1"),
        "two days": ("2023-01-02", "st-1"),
        "undated elsewhere": (None, "st-2"),
    }
    sales = [(sale_id, "2023-01-01", "st-1", "p-1", "1") for sale_id in second_lines]
    sales += [
        (sale_id, *header, "p-2", "1") for sale_id, header in second_lines.items()
    ]
    assert collect_sorted_rows(
        queries.inconsistent_sales(
            spark, small_star.write_exports(tmp_path, sales=sales)
        )
    ) == [
        ("two days", 2, 2, "sale_date"),
        ("undated elsewhere", 2, 2, "sale_date,store_id"),
    ]


def test_imputation_impact_separates_imputed_from_actual_revenue(spark, tmp_path):
    sales = [
        ("priced", "2023-01-01", "st-1", "p-1", "3"),
        ("undated", "tbc", "st-1", "p-1", "1"),
        ("no quantity", "2023-01-01", "st-1", "p-1", "n/a"),
        ("at the median of 800", "2023-01-01", "st-1", "p-3", "5"),
    ]
    impact_df = queries.imputation_impact(
        spark, small_star.write_exports(tmp_path, sales=sales)
    )
    assert collect_sorted_rows(impact_df) == [
        ("cat-1", 4, 8000, 1, 4000, 1, 1, 1000, 0.5)
    ]


def test_reports_only_statistically_significant_gaps(spark, tmp_path):
    open_days = [n for n in range(1, 23) if n not in (15, 16)]
    line_counts_by_store = {
        "st-1": dict.fromkeys(open_days, 10),
        "st-2": {n: 10 for n in open_days if n not in (5, 6, 7)},
        "st-3": {1: 1, 22: 1},
    }
    sales = [
        (f"{store}-{n}-{line}", f"2023-01-{n:02d}", store, "p-1", "1")
        for store, daily_counts in line_counts_by_store.items()
        for n, count in daily_counts.items()
        for line in range(count)
    ]
    gaps_df = queries.store_reporting_gaps(
        spark, small_star.write_exports(tmp_path, sales=sales)
    )
    assert collect_sorted_rows(gaps_df) == [
        (
            "st-2",
            day("2023-01-05"),
            day("2023-01-07"),
            3,
            pytest.approx(170 / 372 * 30),
            False,
        )
    ]


def test_store_that_stopped_reporting_has_ongoing_gap(spark, tmp_path):
    sales = [
        (f"{store}-{n}-{line}", f"2023-01-{n:02d}", store, "p-1", "1")
        for store, last_day in {"st-1": 31, "st-2": 11}.items()
        for n in range(1, last_day + 1)
        for line in range(10)
    ]
    gaps_df = queries.store_reporting_gaps(
        spark, small_star.write_exports(tmp_path, sales=sales)
    )
    assert collect_sorted_rows(gaps_df) == [
        ("st-2", day("2023-01-12"), day("2023-01-31"), 20, 100, True)
    ]
