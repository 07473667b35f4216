"""Test models on synthetic sales with a known structure and on held-out generated data."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests import small_star
from tests.helpers import day, collect_sorted_rows, write_parquet
from tillhouse.models import queries
from tillhouse.models.claim_risk import score_sales
from tillhouse.models.promotions import promotion_impact
from tillhouse.models.reliability import fit_weibull
from tillhouse.operators.clustering import k_means
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.schema import PROMOTIONS_SCHEMA

LIFE_TABLE_SCHEMA = "category_id string, age_days int, leaving bigint, failures bigint"
LABELLED_SCHEMA = "category_id string, product_id string, store_id string, label int"


def make_daily_sales(start_date: str, n_days: int, line_count_fn) -> list[tuple]:
    """Build `line_count_fn(date)` raw sale lines per date, each for one 1,000-dollar unit."""
    dates = [day(start_date) + timedelta(n) for n in range(n_days)]
    return [
        (f"{date}-{n}", str(date), "st-1", "p-1", "1")
        for date in dates
        for n in range(line_count_fn(date))
    ]


def weekly_seasonality(date) -> int:
    return 40 if date.weekday() == 5 else 20


def log_likelihood(life_table: list[tuple], shape: float, scale: float) -> float:
    return sum(
        failures * (math.log(shape / scale) + (shape - 1) * math.log(age / scale))
        - exits * (age / scale) ** shape
        for _, age, exits, failures in life_table
    )


@pytest.mark.parametrize("true_shape", [0.5, 3.0, 60.0])
def test_weibull_fit_maximizes_likelihood(frame, true_shape):
    rng = random.Random(1)
    samples = [
        (math.ceil(rng.weibullvariate(400, true_shape)), rng.randint(1, 900))
        for _ in range(5000)
    ]
    exits = Counter(min(sample) for sample in samples)
    failures = Counter(
        failure_age
        for failure_age, censoring_age in samples
        if failure_age <= censoring_age
    )
    life_table = [("a", age, exits[age], failures[age]) for age in exits]
    fit = fit_weibull(frame(LIFE_TABLE_SCHEMA, life_table)).first()

    assert (fit.shape, fit.scale_days) == pytest.approx((true_shape, 400), rel=0.15)
    assert fit.claim_prob_1_year == pytest.approx(
        1 - math.exp(-((365 / fit.scale_days) ** fit.shape))
    )
    fitted_log_likelihood = log_likelihood(life_table, fit.shape, fit.scale_days)
    for factor in (0.99999, 1.00001):
        assert (
            log_likelihood(life_table, fit.shape * factor, fit.scale_days)
            < fitted_log_likelihood
        )
        assert (
            log_likelihood(life_table, fit.shape, fit.scale_days * factor)
            < fitted_log_likelihood
        )


def test_weibull_fit_requires_enough_failures(frame):
    life_table = [
        ("few", 5, 9, 5),
        ("few", 9, 9, 4),
        ("none", 3, 7, 0),
        ("one age", 5, 50, 50),
    ]
    assert collect_sorted_rows(fit_weibull(frame(LIFE_TABLE_SCHEMA, life_table))) == [
        ("few", 18, 9, None, None, None),
        ("none", 7, 0, None, None, None),
        ("one age", 50, 50, None, None, None),
    ]


def test_k_means_converges_independently_of_partitioning(frame):
    rng = random.Random(3)
    rows = [
        (n, [rng.gauss(n % 4, 0.3), rng.gauss(n % 2, 0.3)], 1 + n % 5)
        for n in range(120)
    ]
    points_df = frame("id int, position array<double>, weight int", rows)
    result = collect_sorted_rows(k_means(points_df, "position", 4, "weight"))
    assert result == collect_sorted_rows(
        k_means(points_df.repartition(7), "position", 4, "weight")
    )

    positions = np.array([row[1] for row in result])
    clusters = np.array([row[3] for row in result])
    centroids = np.array(
        [positions[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(positions[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert [row[4] for row in result] == pytest.approx(distances.min(axis=1))


def test_k_means_with_fewer_distinct_points_than_clusters(frame):
    points_df = frame(
        "position array<double>, weight int", [([0.5], 9), ([0.5], 1), ([1 / 3], 1)]
    )
    assert collect_sorted_rows(
        k_means(points_df, "position", 4, "weight"), "cluster"
    ) == [(0,), (0,), (1,)]
    assert k_means(points_df.limit(0), "position", 4, "weight").isEmpty()


def test_k_means_raises_if_not_converged(frame):
    points_df = frame(
        "position array<double>, weight int", [([float(n)], 1) for n in range(9)]
    )
    with pytest.raises(RuntimeError, match="not converged"):
        k_means(points_df, "position", 2, "weight", max_iterations=1)


def test_risk_reflects_failure_rates_and_handles_unseen_values(frame):
    failures = {"bad": 60, "good": 2, "fair": 10, "usual": 11}
    training = [
        ("cat", name, "shop", int(n < count))
        for name, count in failures.items()
        for n in range(200)
    ]
    sales = [("cat", name, "shop", 0) for name in ("bad", "good", "new")] + [
        ("other", "x", "y", 0)
    ]
    risk = dict(
        collect_sorted_rows(
            score_sales(
                frame(LABELLED_SCHEMA, training), frame(LABELLED_SCHEMA, sales)
            ),
            "product_id",
            "risk",
        )
    )
    assert 0.01 < risk["good"] < risk["new"] < risk["bad"] < 0.3
    assert risk["x"] == pytest.approx(83 / 800)


@pytest.mark.parametrize(("labels", "risk"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_risk_is_constant_for_empty_or_single_class_training_data(frame, labels, risk):
    training_df = frame(
        LABELLED_SCHEMA, [("cat", "item", "shop", label) for label in labels]
    )
    sales_df = frame(
        LABELLED_SCHEMA, [("cat", "item", "shop", 0), ("new", "new", "new", 1)]
    )
    assert collect_sorted_rows(score_sales(training_df, sales_df), "risk") == [
        (risk,),
        (risk,),
    ]


def test_promotion_uplift_is_net_of_pull_forward(spark, frame, tmp_path):
    line_deltas = {
        "2024-03-08": 60,
        "2024-03-09": 90,
        "2024-03-11": -10,
        "2024-03-12": -5,
    }
    sales = make_daily_sales(
        "2024-01-01",
        140,
        lambda date: weekly_seasonality(date) + line_deltas.get(str(date), 0),
    )
    warehouse = open_warehouse(spark, small_star.write_exports(tmp_path, sales=sales))
    (detected_promotion,) = collect_sorted_rows(promotion_impact(warehouse))
    assert detected_promotion[:3] == (day("2024-03-08"), day("2024-03-09"), "cat-1")
    assert detected_promotion[3:] == pytest.approx(
        (210_000, 60_000, 150_000, 15_000, 135_000, 0), abs=0.01
    )

    (placebo,) = promotion_impact(
        warehouse, frame("sale_date date", [(day("2024-01-20"),)])
    ).collect()
    assert (placebo.promotion_revenue, placebo.net_uplift) == pytest.approx(
        (40_000, 0), abs=0.01
    )


def test_promotion_detection_ignores_single_receipt_and_single_store_spikes(
    spark, tmp_path
):
    receipt_counts = {
        ("2024-02-01", "st-1"): 200,
        **{("2024-03-01", f"st-{n}"): 30 for n in (1, 2, 3)},
    }
    sales = [
        (f"{date}-{store}-{n}", date, store, "p-0", "500")
        for _, date, *_ in make_daily_sales("2024-01-01", 98, lambda date: 1)
        for store in ("st-1", "st-2", "st-3")
        for n in range(receipt_counts.get((date, store), 10))
    ] + [("long", "2024-01-15", "st-1", f"p-{n}", "1") for n in range(100)]
    products = [(f"p-{n}", "", "cat-1", None, "2") for n in range(100)]
    folder = small_star.write_exports(tmp_path, sales=sales, products=products)
    detected_df = queries.promotion_impact(spark, folder)
    assert collect_sorted_rows(detected_df, "promotion_start", "promotion_revenue") == [
        (day("2024-03-01"), 90 * 500 * 2)
    ]

    all_stores_day = day("2024-03-20")
    no_stores_day = day("2024-03-25")
    planned = [
        (1, None, all_stores_day, all_stores_day, None, None),
        (2, None, no_stores_day, no_stores_day, [], None),
    ]
    write_parquet(tmp_path / "planned.parquet", PROMOTIONS_SCHEMA, planned)
    planned_impact_df = queries.promotion_impact(
        spark, folder, calendar=str(tmp_path / "planned.parquet")
    )
    assert collect_sorted_rows(planned_impact_df, "promotion_start") == [
        (day("2024-03-20"),)
    ]


def test_placebo_promotion_uplift_is_consistent_with_standard_error(
    spark, frame, tmp_path
):
    rng = random.Random(4)
    sales = make_daily_sales("2020-01-01", 1800, lambda date: rng.randint(1, 9))
    warehouse = open_warehouse(spark, small_star.write_exports(tmp_path, sales=sales))
    placebo_df = frame(
        "sale_date date", [(day("2020-02-01") + timedelta(30 * n),) for n in range(58)]
    )
    z_scores = [
        row.net_uplift / row.standard_error
        for row in promotion_impact(warehouse, placebo_df).collect()
    ]
    assert len(z_scores) == 58
    assert abs(np.mean(z_scores)) < 0.4 and 0.7 < np.std(z_scores) < 1.3


def test_revenue_optimization_identifies_underperforming_stores_per_lever(
    spark, tmp_path
):
    products = [
        ("dear", "", "cat-1", None, "1000"),
        ("cheap", "", "cat-1", None, "100"),
        ("case", "", "cat-2", None, "50"),
    ]
    baskets = {
        "strong-1": ["dear", "case"],
        "strong-2": ["dear", "case"],
        "no-cases": ["dear"],
        "sells-cheap": ["cheap", "case"],
    }
    folder = small_star.write_exports(
        tmp_path,
        products=products,
        stores=[(store, None, None, "France") for store in baskets],
        sales=[
            (f"{store}-{n}", "2024-01-01", store, product, "1")
            for store, basket in baskets.items()
            for product in basket
            for n in range(40)
        ],
    )
    suggestions_df = queries.revenue_optimization(spark, folder)
    assert collect_sorted_rows(
        suggestions_df, "store_id", "lever", "subject", "estimated_gain"
    ) == [
        ("no-cases", "bundle", "cat-2", 2000),
        ("no-cases", "range", "case", 1000),
        ("sells-cheap", "price", None, 36_000),
        ("sells-cheap", "range", "dear", 40_000),
    ]


def test_range_suggestions_match_brute_force_top_k(spark, tmp_path):
    rng = random.Random(6)
    prices = {f"p-{n:02d}": rng.choice([10, 25, 70, 200]) for n in range(40)}
    line_counts = {"strong": {product: rng.choice([2, 5, 9]) for product in prices}}
    line_counts["weak"] = {product: rng.choice([0, 0, 1, 12]) for product in prices}
    folder = small_star.write_exports(
        tmp_path,
        products=[
            (product, "", "cat-1", None, str(price))
            for product, price in prices.items()
        ],
        stores=[(store, None, None, "France") for store in line_counts],
        sales=[
            (
                f"{store}-{product}-{n}",
                "2024-01-01",
                store,
                product,
                "500" if store == "strong" else "1",
            )
            for store, counts in line_counts.items()
            for product, count in counts.items()
            for n in range(count)
        ],
    )
    scale = sum(line_counts["weak"].values()) / sum(line_counts["strong"].values())
    gains = []
    for product, price in prices.items():
        expected_lines = line_counts["strong"][product] * scale
        if (
            shortfall := expected_lines - line_counts["weak"][product]
        ) >= 2 * math.sqrt(expected_lines):
            gains.append((-round(shortfall * price * 500, 2), product))
    expected = [
        (rank, product, -gain)
        for rank, (gain, product) in enumerate(sorted(gains)[:4], start=1)
    ]
    suggestions_df = queries.revenue_optimization(spark, folder, k=4).filter(
        "lever = 'range'"
    )
    assert (
        len(gains) > 4
        and collect_sorted_rows(suggestions_df, "place", "subject", "estimated_gain")
        == expected
    )
