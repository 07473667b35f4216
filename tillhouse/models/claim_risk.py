"""Predict the early-failure risk of each sale from its category, product and store history.

Risk is the overall early-failure rate multiplied by one factor per dimension. Each factor is a
group's ratio of observed failures to those expected under the preceding factors, shrunk toward 1
when data is sparse (a gamma-Poisson model). Fitting needs only grouped counts, so it scales to any
number of products.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit, zeroifnull

from tillhouse.analytics.warranty import sale_outcomes
from tillhouse.functions.arithmetic import ratio
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.features import EARLY_FAILURE_DAYS
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize

_FACTOR_COLUMNS = ("category_id", "product_id", "store_id")

# There are too few categories to estimate their variance, so assume a wide prior.
_CATEGORY_VARIANCE = 1.0


def _estimate_between_group_variance(group_stats: DataFrame) -> float:
    """Estimate the variance of the true factors net of Poisson noise, weighted so that no group dominates."""
    weight = expr("1 / pow(1 + expected, 2)")
    excess_variance = F.sum(weight * expr("pow(failures - expected, 2) - failures"))
    variance = ratio(excess_variance, F.sum(weight * expr("pow(expected, 2)")))
    return group_stats.agg(greatest(variance, lit(0.0))).first()[0]


def _fit_factor(training: DataFrame, column: str) -> DataFrame:
    """Return the risk multiplier (`factor`) and raw failure `rate` for each value of `column`."""
    aggregated = training.groupBy(column).agg(
        F.sum("label").alias("failures"),
        F.sum("risk").alias("expected"),
        avg("label").alias("rate"),
    )
    group_stats = materialize(aggregated, "risk-groups")
    variance = (
        _CATEGORY_VARIANCE
        if column == "category_id"
        else _estimate_between_group_variance(group_stats)
    )
    factor = (1 + variance * col("failures")) / (1 + variance * col("expected"))
    return group_stats.select(column, factor.alias("factor"), "rate")


def _apply_factor(sales: DataFrame, factors: DataFrame, column: str) -> DataFrame:
    return (
        lookup_join(sales, factors.select(column, "factor"), column, "left")
        .withColumn("risk", expr("least(risk * coalesce(factor, 1), 1)"))
        .drop("factor")
    )


def score_sales(training: DataFrame, sales: DataFrame) -> DataFrame:
    """Fit on `training`, then add the predicted `risk` and the category failure rate (`baseline_risk`) to `sales`."""
    overall_rate = training.agg(avg("label")).first()[0] or 0.0
    training = training.withColumn("risk", lit(overall_rate))
    sales = sales.withColumn("risk", lit(overall_rate))
    factors = {}
    for column in _FACTOR_COLUMNS:
        factors[column] = _fit_factor(training, column)
        training = _apply_factor(training, factors[column], column)
        sales = _apply_factor(sales, factors[column], column)

    category_rates = factors["category_id"].selectExpr(
        "category_id", "rate AS baseline_risk"
    )
    return lookup_join(sales, category_rates, "category_id", "left").withColumns(
        {"risk": F.round("risk", 9), "baseline_risk": zeroifnull("baseline_risk")}
    )


def predict_early_failures(
    warehouse: Warehouse, train_before: date, start: date, end: date
) -> DataFrame:
    """Train on purchases before `train_before` and score those from `start` (inclusive) to `end` (exclusive).

    `label` holds the actual outcome. To avoid label leakage, the training period must end early
    enough for all its labels to be known by `start`.
    """
    if train_before + timedelta(EARLY_FAILURE_DAYS) > start:
        raise ValueError(
            f"training must end at least {EARLY_FAILURE_DAYS} days before scoring starts"
        )
    sale_date = col("sale_date")
    in_training_period = sale_date < train_before
    in_scoring_period = (sale_date >= start) & (sale_date < end)
    labelled = materialize(
        sale_outcomes(warehouse, *_FACTOR_COLUMNS)
        .filter((col("quantity") > 0) & (in_training_period | in_scoring_period))
        .selectExpr(
            "sale_id", "sale_date", *_FACTOR_COLUMNS, "int(failed_early) AS label"
        ),
        "labelled-sales",
    )
    return score_sales(
        labelled.filter(in_training_period), labelled.filter(in_scoring_period)
    )
