"""Test reports against hand-computed results, using sample data that covers boundary conditions."""

import math

import pytest

from tests import small_star
from tests.helpers import approx_rows, day, collect_sorted_rows
from tillhouse.catalog import all_queries

QUERIES = all_queries()

# Product revenue shares are exactly 80%, 15% and 5%. February has no sales, and Peru has no region.
SAMPLE_TABLES = {
    "products": [
        ("a", "A", "cat-1", "2023-02-10", "1000"),
        ("b", "B", "cat-2", "2022-12-01", "100"),
        ("c", "C", "cat-2", None, "50"),
        ("lost", "L", "cat-9", None, "10"),
    ],
    "stores": [
        ("s1", "One", "Paris", "France"),
        ("s2", "Two", "Paris", "France"),
        ("s3", "Three", "Lima", "Peru"),
        ("s4", "Four", None, None),
    ],
    "sales": [
        ("r1", "2023-01-01", "s1", "a", "1"),
        ("r1", "2023-01-01", "s1", "b", "5"),
        ("r2", "02-01-2023", "s2", "a", "3"),
        ("r3", "2023-01-09", "s2", "b", "11"),
        ("r4", "2023-01-10", "s2", "b", "-1"),
        ("r5", "2023-03-01", "s1", "a", "4"),
        ("r6", "2023-03-01", "s3", "c", "1"),
        ("r7", "2023-03-02", "s3", "c", "3"),
        ("r8", "tbc", "s3", "c", "6 pcs"),
        ("r9", "2023-01-05", "s1", "lost", "2"),
    ],
    # The first three claims are filed 89 days after, 90 days after and two days before their sale.
    "warranty": [
        ("k1", "2023-03-31", "r1", "Fixed"),
        ("k2", "2023-04-02", "r2", "Fixed"),
        ("k3", "2023-02-27", "r5", None),
        ("k4", None, "r9", None),
        ("k5", None, "nobody", None),
        ("k6", None, None, None),
    ],
}

EXPECTED_REPORTS = {
    "category_attach_rate": [
        ("cat-1", "cat-2", 3, 1, 1 / 3, 7 / 15),
        ("cat-2", "cat-1", 5, 1, 1 / 5, 7 / 15),
    ],
    "claim_cohorts": [
        (day("2023-01-01"), 3, 1, 2, 2, 2, 2 / 3),
        (day("2023-03-01"), 3, 0, 0, 0, 0, 0),
    ],
    "claim_rate_per_unit": [
        ("a", 3, 8, 3, 37.5, 100),
        ("b", 3, 15, 0, 0, 0),
        ("c", 3, 10, 0, 0, 0),
    ],
    "claim_survival_curve": [("cat-1", 89, 3, 1, 2 / 3), ("cat-1", 90, 2, 1, 1 / 3)],
    "date_order_audit": [
        ("claim_before_sale", "r5", "a", "k3", day("2023-02-27"), 2),
        ("sale_before_launch", "r1", "a", None, day("2023-01-01"), 40),
        ("sale_before_launch", "r2", "a", None, day("2023-01-02"), 39),
    ],
    # Revenue on January 2 is exactly twice its baseline, so it is not flagged as a spike.
    "demand_spikes": [(None, day("2023-03-02"), 150, 50, 3)],
    "product_lifecycle_curve": [
        ("cat-1", -1, 4000, 4, 1, 4000, 4000),
        ("cat-1", 1, 4000, 4, 1, 4000, 8000),
        ("cat-2", 1, 1500, 15, 1, 1500, 1500),
    ],
    "product_returns": [
        ("a", 8, 0, 8000, 0, 8000, 0),
        ("b", 16, 1, 1600, 100, 1500, 1 / 16),
        ("c", 10, 0, 500, 0, 500, 0),
    ],
    "product_revenue_concentration": [
        ("a", 8000, 1, 0.8, "A"),
        ("b", 1500, 2, 0.95, "B"),
        ("c", 500, 3, 1, "C"),
    ],
    "repair_status_mix": [
        ("cat-1", "fixed", 2, 2 / 3, 1, 89.5),
        ("cat-1", "unknown", 1, 1 / 3, 0, -2),
    ],
    "revenue_bucket_mix": [
        ("budget", 6, 0, 1, 4, 1, 0, 2000, 0.2),
        ("midrange", 3, 1, 2, 0, 0, 0, 8000, 0.8),
    ],
    "store_revenue_trend": [("s1", day("2023-01-01"), 3, 1250.0, 1750 / 3, 75 / 196)],
    "top_products": [
        (1, "a", "a", "phone", 8000, 8, 2),
        (2, "b", "b", "tablet", 1500, 15, 2),
        (3, "c", "c", "tablet", 500, 10, 1),
    ],
}

EXPECTED_AUDITS = {
    "cascade_loss": [("cat-9", 1, 1, 20, 1)],
    "foreign_key_flags": [
        ("k1", day("2023-03-31"), "r1", "fixed", "valid"),
        ("k2", day("2023-04-02"), "r2", "fixed", "valid"),
        ("k3", day("2023-02-27"), "r5", None, "valid"),
        ("k4", None, "r9", None, "dropped"),
        ("k5", None, "nobody", None, "unknown"),
        ("k6", None, None, None, "missing"),
    ],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return small_star.write_exports(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.mark.parametrize("name", EXPECTED_AUDITS)
def test_audit_returns_expected_rows(spark, exports, name):
    assert collect_sorted_rows(QUERIES[name](spark, exports)) == approx_rows(
        *EXPECTED_AUDITS[name]
    )


def test_parse_failure_report_counts_raw_values_by_outcome(spark, exports):
    assert collect_sorted_rows(
        QUERIES["parse_failure_report"](spark, exports).filter(
            "column_name > 'claim_date'"
        )
    ) == [
        ("launch_date", "missing", 2, 0, None),
        ("launch_date", "year_first", 2, 2, "2022-12-01"),
        ("price", "plain", 4, 4, "10"),
        ("quantity", "extracted", 1, 1, "6 pcs"),
        ("quantity", "plain", 9, 7, "-1"),
        ("sale_date", "day_first", 1, 1, "02-01-2023"),
        ("sale_date", "failed", 1, 1, "tbc"),
        ("sale_date", "year_first", 8, 6, "2023-01-01"),
    ]


def test_column_profile_counts_unparseable_values_as_nulls(spark, exports):
    profile = {
        row[:2]: row[2:]
        for row in QUERIES["approx_column_profile"](spark, exports).collect()
    }
    assert len(profile) == 20
    assert profile["sales", "sale_date"] == (10, 1, 7)
    assert profile["warranty", "repair_status"] == (6, 4, 1)
