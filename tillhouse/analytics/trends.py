"""Revenue time series reports. Lines with a null sale date are excluded throughout.

Lines are pre-aggregated by day or month, so each window partition has at most one row per date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trunc, when, zeroifnull

from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.dates import WEEK_DAYS, YEAR_MONTHS, month_number
from tillhouse.operators.time_series import (
    calendar_window,
    with_calendar_aggregates,
    with_exponential_smoothing,
)
from tillhouse.plans.warehouse import Warehouse


def daily_revenue(warehouse: Warehouse, *by: str) -> DataFrame:
    """Return revenue for each date with sales, grouped by the line, product or store columns in `by`."""
    return (
        warehouse.lines(*by)
        .filter("sale_date IS NOT NULL")
        .groupBy(*by, "sale_date")
        .agg(F.sum("total_revenue").alias("daily_revenue"))
    )


def monthly_revenue(warehouse: Warehouse, *by: str) -> DataFrame:
    """Return revenue for each month with sales, grouped as in `daily_revenue`."""
    return (
        warehouse.lines(*by)
        .filter("sale_date IS NOT NULL")
        .groupBy(*by, trunc("sale_date", "month").alias("month_start"))
        .agg(F.sum("total_revenue").alias("revenue"))
    )


def daily_revenue_trend(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Return daily revenue from `start` to `end` (exclusive), with a rolling sum over seven trading days.

    The window skips days without sales, and the first windows include days before `start`.
    """
    trading_week_window = Window.orderBy("sale_date").rowsBetween(1 - WEEK_DAYS, 0)
    return (
        daily_revenue(warehouse)
        .filter(col("sale_date") < end)
        .withColumn(
            "rolling_7_day_revenue", F.sum("daily_revenue").over(trading_week_window)
        )
        .filter(col("sale_date") >= start)
        .orderBy("sale_date")
    )


def rolling_calendar_revenue(warehouse: Warehouse) -> DataFrame:
    """Return daily revenue with a rolling sum and daily average over exactly seven calendar days."""
    aggregates = {
        "rolling_7_day_revenue": F.sum("daily_revenue"),
        "days_with_sales": count("*").cast("int"),
        "rolling_7_day_avg": ratio(F.sum("daily_revenue"), lit(WEEK_DAYS)),
    }
    return with_calendar_aggregates(
        daily_revenue(warehouse), aggregates, "sale_date", 1 - WEEK_DAYS, 0
    )


def demand_spikes(warehouse: Warehouse, factor: int = 2) -> DataFrame:
    """Find days when a region's revenue exceeded `factor` times its daily average over the preceding week."""
    prev_week_window = calendar_window(["store_region"], "sale_date", -WEEK_DAYS, -1)
    prev_revenue = col("earlier_revenue")
    prev_trading_days = col("earlier_days")
    return (
        daily_revenue(warehouse, "store_region")
        .withColumns(
            {
                "earlier_revenue": F.sum("daily_revenue").over(prev_week_window),
                "earlier_days": count("daily_revenue").over(prev_week_window),
            }
        )
        .filter(
            (prev_revenue > 0)
            & (col("daily_revenue") * prev_trading_days > prev_revenue * factor)
        )
        .select(
            "store_region",
            "sale_date",
            "daily_revenue",
            ratio(prev_revenue, prev_trading_days).alias("baseline"),
        )
        .withColumn("lift", ratio("daily_revenue", "baseline"))
    )


def monthly_category_growth(warehouse: Warehouse) -> DataFrame:
    """Return each category's monthly revenue with month-over-month and year-over-year growth."""
    category_window = Window.partitionBy("category_id").orderBy("month")

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(category_window.rangeBetween(-months, -months))

    def compute_growth(baseline_col: str) -> Column:
        return when(
            col(baseline_col) > 0,
            ratio(col("revenue") - col(baseline_col), baseline_col),
        )

    return (
        monthly_revenue(warehouse, "category_id")
        .withColumn("month", month_number("month_start"))
        .withColumn("prev_month_revenue", lag_revenue(1))
        .withColumn("prev_year_revenue", lag_revenue(YEAR_MONTHS))
        .withColumns(
            {
                "month_growth": compute_growth("prev_month_revenue"),
                "year_growth": compute_growth("prev_year_revenue"),
            }
        )
        .drop("month")
    )


def smoothed_store_revenue(
    warehouse: Warehouse, span_days: int = WEEK_DAYS
) -> DataFrame:
    """Apply exponential smoothing to each store's daily revenue, using only days with sales."""
    return with_exponential_smoothing(
        daily_revenue(warehouse, "store_id"),
        "smoothed_revenue",
        "daily_revenue",
        series=["store_id"],
        day="sale_date",
        weight=2 / (span_days + 1),
    )


def store_revenue_trend(warehouse: Warehouse, min_months: int = 3) -> DataFrame:
    """Fit a least-squares linear trend to each store's revenue, from its first month to its last.

    Months without sales count as zero but need no generated rows: x runs from 0 to n - 1, so its mean
    and variance follow from n, and each empty month adds the same amount to y's sum of squared deviations.
    """
    store_window = Window.partitionBy("store_id")
    store_months = (
        monthly_revenue(warehouse, "store_id")
        .withColumn("y", zeroifnull("revenue"))
        .withColumn("first_month", F.min("month_start").over(store_window))
        .withColumn("x", month_number("month_start") - month_number("first_month"))
        .withColumn("n_months", F.max("x").over(store_window) + 1)
        .withColumn("mean_y", ratio(F.sum("y").over(store_window), "n_months"))
        .filter(col("n_months") >= min_months)
    )
    n = col("n_months").cast("double")
    y = col("y")
    mean_y = col("mean_y")
    empty_months = n - count("*")
    regression_stats = store_months.groupBy(
        "store_id", "first_month", "n_months", "mean_y"
    ).agg(
        ratio(F.sum(expr("(2 * x - n_months + 1) * y")), lit(2)).alias("sxy"),
        (F.sum((y - mean_y) ** 2) + empty_months * mean_y**2).alias("syy"),
        ((F.min(y) == F.max(y)) & ((empty_months == 0) | (F.max(y) == 0))).alias(
            "flat"
        ),
    )
    slope = col("sxy") / (n * (n * n - 1) / 12)
    return regression_stats.select(
        "store_id",
        "first_month",
        "n_months",
        slope.alias("slope"),
        (mean_y - slope * (n - 1) / 2).alias("intercept"),
        when(~col("flat"), ratio(slope * col("sxy"), "syy")).alias("r_squared"),
    )
