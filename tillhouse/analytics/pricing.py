"""Pricing reports: price elasticity, revenue restated at historical list prices, and store markdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    dayofweek,
    expr,
    isnotnull,
    log,
    sqrt,
    struct,
    trunc,
)

from tillhouse.functions.arithmetic import ratio, sum_if, sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.paid_prices import paid_lines, with_promotion
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize

# Minimum sum of squared log-price deviations. Below this, the fitted slope would be noise.
MIN_PRICE_VARIATION = 0.0001


def price_elasticity(
    warehouse: Warehouse, sale_prices: DataFrame, price_factor: float
) -> DataFrame:
    """Estimate each category's percent change in daily units for a 1% change in the price paid.

    The elasticity is the least-squares slope of log units on log(paid revenue / list revenue).
    Both are demeaned within each month and weekday to control for trend, seasonality and day-of-week
    effects. `revenue_change` is the predicted relative change from multiplying prices by `price_factor`.
    """
    peer_window = Window.partitionBy(
        "category_id", trunc("sale_date", "month"), dayofweek("sale_date")
    )
    return (
        paid_lines(warehouse, sale_prices, "category_id")
        .filter("sale_date IS NOT NULL AND paid_price_missing_flag = 0")
        .filter("quantity > 0 AND total_revenue > 0 AND paid_revenue > 0")
        .groupBy("category_id", "sale_date")
        .agg(
            log(ratio(F.sum("paid_revenue"), F.sum("total_revenue"))).alias("x"),
            log(F.sum("quantity")).alias("y"),
        )
        .select(
            "category_id",
            *[
                (col(name) - avg(name).over(peer_window)).alias(name)
                for name in ("x", "y")
            ],
            (col("sale_date") > F.min("sale_date").over(peer_window)).alias(
                "has_earlier_peer"
            ),
        )
        .groupBy("category_id")
        .agg(
            count("*").alias("n_days"),
            (count_if("has_earlier_peer") - 1).alias("freedom"),
            *[
                F.sum(col(left) * col(right)).alias(left + right)
                for left, right in ("xx", "xy", "yy")
            ],
        )
        .withColumn(
            "elasticity",
            expr(f"IF(freedom > 0 AND xx >= {MIN_PRICE_VARIATION}, xy / xx, NULL)"),
        )
        .withColumn(
            "unexplained", expr("IF(yy < elasticity * xy, 0, yy - elasticity * xy)")
        )
        .select(
            "category_id",
            "n_days",
            "elasticity",
            sqrt(ratio("unexplained", expr("freedom * xx"))).alias("std_error"),
            (F.pow(price_factor, 1 + col("elasticity")) - 1).alias("revenue_change"),
        )
    )


def restated_revenue(warehouse: Warehouse, price_history: DataFrame) -> DataFrame:
    """Return revenue per category and month at current list prices and at prices as of each sale date.

    Lines that have no date, or predate their product's price history, keep their snapshot revenue.
    Lines are pre-aggregated by product and day before the as-of lookup in the product's price periods.
    """
    price_periods = price_history.groupBy("product_id").agg(
        collect_list(struct("valid_from", "price")).alias("periods")
    )
    effective_period = array_max(
        F.filter("periods", lambda period: period.valid_from <= col("sale_date"))
    )
    return (
        lookup_join(
            warehouse.product_totals("sale_date"), price_periods, "product_id", "left"
        )
        .withColumn("price_then", effective_period.price)
        .groupBy("category_id", trunc("sale_date", "month").alias("month_start"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            sum_if(isnotnull("price_then"), "n_lines").alias("n_matched"),
            sum_or_zero("revenue").alias("snapshot_revenue"),
            sum_or_zero(expr("coalesce(units * price_then, revenue)")).alias(
                "restated_revenue"
            ),
            sum_or_zero(expr("units * (price_then - zeroifnull(price))")).alias(
                "difference"
            ),
        )
    )


def store_markdowns(
    warehouse: Warehouse, sale_prices: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Return each store's discounts, split into promotions and store-level markdowns.

    Only purchases with a positive list price and a recorded paid price are included. A markdown is a
    price below list on a line with no promotion. Undated lines can't be matched to promotions and are
    excluded. `markdown_rate` is the share of non-promoted lines that were marked down.
    """
    eligible_lines = paid_lines(warehouse, sale_prices).filter(
        "sale_date IS NOT NULL AND paid_price_missing_flag = 0 AND quantity > 0 AND total_revenue > 0"
    )
    is_promoted = isnotnull("promotion_id")
    is_marked_down = ~is_promoted & (col("discount") > 0)
    return (
        with_promotion(materialize(eligible_lines, "paid-lines"), promotions)
        .groupBy("store_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_promoted).alias("n_promoted"),
            count_if(is_marked_down).alias("n_marked_down"),
            F.sum("total_revenue").alias("list_revenue"),
            sum_if(is_promoted, "discount").alias("promotion_discount"),
            sum_if(is_marked_down, "discount").alias("markdown_discount"),
            ratio(count_if(is_marked_down), count_if(~is_promoted)).alias(
                "markdown_rate"
            ),
        )
    )
