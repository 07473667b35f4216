"""Forecast monthly warranty claims from historical sales, to size warranty reserves.

Each monthly purchase cohort generates claims at an age-dependent rate. The model estimates these
rates per category and projects every cohort forward. Months are indexed relative to the cutoff:
0 is the first forecast month and -1 is the last observed month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from tillhouse.analytics.warranty import claims_with_category
from tillhouse.functions.arithmetic import ratio, sum_or_zero
from tillhouse.functions.dates import YEAR_MONTHS, month_number
from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize

# The model runs once per category and cutoff: the actual cutoff, plus earlier ones for backtesting.
_RUN_KEYS = ["category_id", "months_back"]


def _month_offset(date_column: Column | str, cutoff: date) -> Column:
    return month_number(date_column) - month_number(lit(cutoff))


def _count_monthly_purchases(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Count purchases per category and month before the cutoff."""
    return (
        warehouse.lines("category_id")
        .filter(col("sale_date") < cutoff)
        .groupBy("category_id", _month_offset("sale_date", cutoff).alias("month"))
        .agg(count_if(col("quantity") > 0).alias("purchases"))
    )


def _count_claims_by_sale_month(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Count claims per sale and claim month, with the sale's `age` in months and a first-claim flag."""
    claim_month = _month_offset("claim_date", cutoff)
    age = claim_month - _month_offset(date_sub("claim_date", "days_to_claim"), cutoff)
    is_first = col("month") == F.min("month").over(Window.partitionBy("sale_id"))
    return (
        claims_with_category(warehouse)
        .groupBy("category_id", "sale_id", claim_month.alias("month"), age.alias("age"))
        .agg(count("*").alias("claims"))
        .withColumn("first_claims", is_first.cast("int"))
    )


def _build_monthly_counts(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Combine purchase counts per category and month with claim counts per category, month and age."""
    return (
        union_all(
            [
                _count_monthly_purchases(warehouse, cutoff),
                _count_claims_by_sale_month(warehouse, cutoff),
            ]
        )
        .groupBy("category_id", "month", "age")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("purchases", "claims", "first_claims")
            ]
        )
    )


def _compute_claim_rates(history: DataFrame) -> DataFrame:
    """Compute the first-claim rate at each age, among purchases that have reached that age."""
    oldest_first = Window.partitionBy(*_RUN_KEYS).orderBy(desc("age"))
    return (
        history.withColumn("age", expr("IF(purchases IS NULL, age, -1 - month)"))
        .filter("age >= 0")
        .groupBy(*_RUN_KEYS, "age")
        .agg(
            ratio(
                F.sum("first_claims"), F.sum(F.sum("purchases")).over(oldest_first)
            ).alias("rate")
        )
    )


def _explode_months(df: DataFrame, horizon_months: int) -> DataFrame:
    """Explode each row into one row per month of the trailing year and the forecast horizon."""
    return df.selectExpr(
        "*", f"explode(sequence({-YEAR_MONTHS}, {horizon_months - 1})) AS month"
    )


def _estimate_expected_claims(history: DataFrame, horizon_months: int) -> DataFrame:
    """Estimate first claims for the trailing year and the horizon, assuming future sales repeat last year's."""
    purchases = history.filter("purchases IS NOT NULL").select(
        *_RUN_KEYS, "month", "purchases"
    )
    projected_purchases = purchases.withColumn(
        "month", col("month") + YEAR_MONTHS
    ).filter("month >= 0")
    cohorts = purchases.unionByName(projected_purchases).withColumnRenamed(
        "month", "cohort"
    )
    return (
        _explode_months(_compute_claim_rates(history), horizon_months)
        .withColumn("cohort", expr("month - age"))
        .join(cohorts, [*_RUN_KEYS, "cohort"])
        .selectExpr(*_RUN_KEYS, "month", "rate * purchases AS expected")
    )


def _predict(counts: DataFrame, horizon_months: int) -> DataFrame:
    """Return actual `claims` and the `baseline` and `model` predictions per run and forecast month.

    First claims are calibrated by the median actual-to-expected ratio of the last twelve months, which
    also accounts for claims of unknown age. Repeat claims on a sale are forecast at their recent mean.
    """
    month = col("month")
    run_window = Window.partitionBy(*_RUN_KEYS)

    def trailing_mean(expression: str) -> Column:
        return avg(when(month < 0, expr(expression))).over(run_window)

    history = counts.filter(month < 0)
    runs = history.filter("purchases IS NOT NULL").select(*_RUN_KEYS).distinct()
    claim_counts = union_all(
        [
            counts.drop("age", "purchases"),
            _estimate_expected_claims(history, horizon_months),
        ]
    )
    calibration_factor = percentile(
        when(month < 0, ratio("first_claims", "expected")), 0.5
    ).over(run_window)
    prediction = col("expected") * calibration_factor + trailing_mean(
        "claims - first_claims"
    )
    return (
        _explode_months(runs, horizon_months)
        .join(claim_counts, [*_RUN_KEYS, "month"], "left")
        .groupBy(*_RUN_KEYS, "month")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("claims", "first_claims", "expected")
            ]
        )
        .withColumn("baseline", trailing_mean("claims"))
        .withColumn("model", coalesce(prediction, "baseline"))
        .filter(month >= 0)
    )


def _backtest_weight() -> Column:
    """Return the weight for blending the model with the baseline, fitted on each category's backtests.

    This is the least-squares slope of actual on predicted deviations from the baseline, clipped to
    [0, 1]. It stays near 1 unless the model's error exceeds Poisson noise, whose variance is roughly
    the count itself.
    """

    def backtest_sum(value: Column) -> Column:
        return F.sum(when(col("months_back") > 0, value)).over(
            Window.partitionBy("category_id")
        )

    baseline = col("baseline")
    predicted = col("model") - baseline
    actual = col("claims") - baseline
    weight = ratio(
        backtest_sum(predicted * actual + baseline),
        backtest_sum(predicted * predicted + baseline),
    )
    return greatest(least(weight, lit(1.0)), lit(0.0))


def forecast_claims(
    warehouse: Warehouse, cutoff: date, horizon_months: int = 3
) -> DataFrame:
    """Return forecast, naive baseline and actual claim counts per category and month from `cutoff` onward.

    Training uses only sales and claims dated before the cutoff. The baseline is the mean of the
    last twelve months. The model is also backtested from two earlier cutoffs, and the forecast is
    shrunk toward the baseline where it performed poorly.
    """
    if cutoff.day != 1 or not 1 <= horizon_months <= YEAR_MONTHS:
        raise ValueError(
            "forecasts start on the first of a month and reach up to a year ahead"
        )
    counts = (
        materialize(_build_monthly_counts(warehouse, cutoff), "claim-counts")
        .withColumn(
            "months_back", explode(lit([0, horizon_months, 2 * horizon_months]))
        )
        .withColumn("month", expr("month + months_back"))
    )
    return (
        _predict(counts, horizon_months)
        .withColumn("trust", _backtest_weight())
        .filter("months_back = 0")
        .select(
            "category_id",
            add_months(lit(cutoff), "month").alias("month_start"),
            col("claims").alias("actual_claims"),
            col("baseline").alias("baseline_claims"),
            expr("round(baseline + trust * (model - baseline), 3) AS forecast_claims"),
        )
    )
