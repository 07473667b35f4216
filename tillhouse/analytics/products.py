"""Product performance and lifecycle reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.dates import WEEK_DAYS, month_number
from tillhouse.operators.ordered import range_slices, with_running_totals
from tillhouse.operators.time_series import calendar_window
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize


def product_age_performance(
    warehouse: Warehouse, product_metrics: DataFrame | None = None
) -> DataFrame:
    """Return revenue, net units and number of products sold by product age, with null age first."""
    return (
        (warehouse.product_totals() if product_metrics is None else product_metrics)
        .groupBy("product_age_yrs")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("units").alias("units_sold"),
            count("*").alias("num_products"),
        )
        .orderBy(asc_nulls_first("product_age_yrs"))
    )


def top_products(warehouse: Warehouse, k: int = 20) -> DataFrame:
    """Return the top `k` products by revenue, with the number of stores that sold each."""
    rank_order = [desc_nulls_last("revenue"), asc("product_id")]
    return (
        warehouse.product_totals(n_stores=count_distinct("store_id"))
        .orderBy(*rank_order)
        .limit(k)
        .join(warehouse.category, "category_id")
        .select(
            row_number().over(Window.orderBy(*rank_order)).alias("place"),
            "product_id",
            "product_name",
            "category_name",
            "revenue",
            "units",
            "n_stores",
        )
    )


def product_returns(warehouse: Warehouse) -> DataFrame:
    """Compute each product's gross sales, returns, net revenue and return rate (returned / gross units)."""
    gross_units = F.sum(greatest("quantity", lit(0)))
    return (
        warehouse.product_totals(gross_units=gross_units)
        .withColumn("returned_units", expr("gross_units - units"))
        .select(
            "product_id",
            "gross_units",
            "returned_units",
            expr("zeroifnull(gross_units * price) AS gross_revenue"),
            expr("zeroifnull(returned_units * price) AS returned_revenue"),
            expr("zeroifnull(revenue) AS net_revenue"),
            ratio("returned_units", "gross_units").alias("return_rate"),
        )
    )


def product_momentum(warehouse: Warehouse) -> DataFrame:
    """Compare the trailing seven calendar days with the previous seven, per product and sale date."""
    current_week_window = calendar_window(["product_id"], "sale_date", 1 - WEEK_DAYS, 0)
    prev_week_window = current_week_window.rangeBetween(1 - 2 * WEEK_DAYS, -WEEK_DAYS)
    return (
        warehouse.product_totals("sale_date")
        .filter("sale_date IS NOT NULL")
        .withColumns(
            {
                "rolling_7_day_units": F.sum("units").over(current_week_window),
                "previous_units": F.sum("units").over(prev_week_window),
            }
        )
        .selectExpr(
            "product_id",
            "sale_date",
            "revenue AS daily_revenue",
            "rolling_7_day_units * price AS rolling_7_day_revenue",
            "rolling_7_day_units",
            "zeroifnull(previous_units * price) AS previous_7_day_revenue",
        )
    )


def product_lifecycle_curve(warehouse: Warehouse) -> DataFrame:
    """Return revenue by category and calendar months since launch. Pre-launch months have negative offsets."""
    cumulative_window = Window.partitionBy("category_id").orderBy("months_since_launch")
    return (
        warehouse.product_totals(month_number("sale_date").alias("month"))
        .withColumn("months_since_launch", col("month") - month_number("launch_date"))
        .filter("months_since_launch IS NOT NULL")
        .groupBy("category_id", "months_since_launch")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            count("*").alias("n_products"),
        )
        .withColumns(
            {
                "revenue_per_product": ratio("revenue", "n_products"),
                "cumulative_revenue": F.sum("revenue").over(cumulative_window),
            }
        )
    )


def revenue_concentration(
    warehouse: Warehouse, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive revenue and assign each an ABC class.

    A product is in class A if higher-ranked products account for less than `a_percent` of revenue,
    in B if they account for less than `b_percent`, and in C otherwise.
    """
    product_revenue = materialize(
        warehouse.product_totals()
        .filter("revenue > 0")
        .select("product_id", "revenue"),
        "earners",
    )
    with_sort_key = product_revenue.withColumn("descending", -col("revenue"))
    sort_cols = ["descending", "product_id"]
    running_total_exprs = {"place": lit(1), "cumulative": col("revenue")}
    ranked = with_running_totals(
        with_sort_key,
        running_total_exprs,
        sort_cols,
        range_slices(with_sort_key, [], sort_cols),
    )

    total = col("total")
    preceding_revenue_x100 = expr("(cumulative - revenue) * 100")
    return ranked.withColumn(
        "total", product_revenue.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        "place",
        ratio("cumulative", total).alias("cumulative_share"),
        when(preceding_revenue_x100 < total * a_percent, "A")
        .when(preceding_revenue_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
