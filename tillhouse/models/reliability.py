"""Fit Weibull time-to-failure curves to distinguish early defects (shape < 1) from wear-out (shape > 1)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    exp,
    expm1,
    expr,
    lit,
    log,
    sequence,
    signum,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.dates import YEAR_DAYS

MIN_FAILURES = 10

# Bisection searches for log(shape) in [-bound, bound] and converges to a precision of 1e-12.
_LOG_SHAPE_BOUND = 40.0
_BISECTION_STEPS = 46


def _apply_to_power_sums(
    shape: Column, finish: Callable[[Column, Column], Column]
) -> Column:
    """Apply `finish` to sum(age ** shape) and sum(age ** shape * log(age)), taken over all subjects."""

    def merge(acc: Column, age_group: Column) -> Column:
        term = age_group["leaving"] * exp(shape * age_group["log_age"])
        return array(acc[0] + term, acc[1] + term * age_group["log_age"])

    return aggregate(
        "ages", array(lit(0.0), lit(0.0)), merge, lambda acc: finish(acc[0], acc[1])
    )


def _bisect(log_shape: Column, step: Column) -> Column:
    """Run one bisection step. The log-likelihood gradient decreases with shape, so its sign gives the direction."""
    shape = exp(log_shape)
    mean_log_age = _apply_to_power_sums(
        shape, lambda power_sum, weighted_sum: weighted_sum / power_sum
    )
    gradient = 1 / shape + col("mean_log_failure_age") - mean_log_age
    return log_shape + signum(gradient) * _LOG_SHAPE_BOUND / F.pow(2, step)


def fit_weibull(life_table: DataFrame, by: str = "category_id") -> DataFrame:
    """Fit the Weibull shape and scale per group by maximum likelihood, with right censoring.

    The input has one row per group and age (age_days, leaving, failures). These are sufficient
    statistics, so the cost of fitting is independent of the number of sales. The optimal scale for a
    given shape has a closed form, which reduces the fit to a one-dimensional search. Ages are
    normalized by the group's maximum to avoid overflow. A group needs at least `MIN_FAILURES`
    failures across two or more distinct ages.
    """
    max_age = F.max("age_days").over(Window.partitionBy(by))
    group_stats = (
        life_table.withColumn("log_age", log(col("age_days") / max_age))
        .groupBy(by)
        .agg(
            F.sum("leaving").alias("n_subjects"),
            F.sum("failures").alias("n_failures"),
            count_if(col("failures") > 0).alias("failure_ages"),
            F.max("age_days").alias("oldest"),
            ratio(expr("sum(failures * log_age)"), F.sum("failures")).alias(
                "mean_log_failure_age"
            ),
            sort_array(collect_list(struct("log_age", "leaving"))).alias("ages"),
        )
    )
    has_enough_failures = (col("n_failures") >= MIN_FAILURES) & (
        col("failure_ages") >= 2
    )
    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    shape, scale = col("shape"), col("scale_days")
    fitted_shape = exp(aggregate(steps, lit(0.0), _bisect))
    power_per_failure = _apply_to_power_sums(
        shape, lambda power_sum, _: ratio(power_sum, "n_failures")
    )
    return (
        group_stats.withColumn("shape", when(has_enough_failures, fitted_shape))
        .withColumn("scale_days", col("oldest") * power_per_failure ** (1 / shape))
        .withColumn("claim_prob_1_year", -expm1(-((YEAR_DAYS / scale) ** shape)))
        .select(
            by, "n_subjects", "n_failures", "shape", "scale_days", "claim_prob_1_year"
        )
    )
