"""Plausibility checks for cleaned rows that pass validation but may still be inaccurate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
)

from tillhouse.functions.arithmetic import ratio, sum_if, sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.profile import find_key_conflicts
from tillhouse.plans.cleaning import Cleaning
from tillhouse.plans.warehouse import DerivedWarehouse, Warehouse
from tillhouse.sources.scratch import materialize

# With this many expected sales, the probability of observing none by chance is about 0.1%.
MIN_EXPECTED_SALES = 7.0


def find_out_of_order_dates(warehouse: Warehouse) -> DataFrame:
    """Find sale lines dated before the product launch and claims dated before the sale."""
    sales = warehouse.lines("launch_date").selectExpr(
        "'sale_before_launch' AS violation",
        "sale_id",
        "product_id",
        "CAST(NULL AS STRING) AS claim_id",
        "sale_date AS event_date",
        "datediff(launch_date, sale_date) AS days_early",
    )
    claims = warehouse.claims.selectExpr(
        "'claim_before_sale' AS violation",
        "sale_id",
        "product_id",
        "claim_id",
        "claim_date AS event_date",
        "-days_to_claim AS days_early",
    )
    return sales.unionByName(claims).filter("days_early > 0")


def inconsistent_sales(warehouse: Warehouse) -> DataFrame:
    """Find sales whose lines have conflicting dates or stores. A receipt should have one of each.

    `n_versions` counts a sale's distinct (date, store) pairs. A null date counts as a distinct value.
    """
    headers = warehouse.lines().select("sale_id", "sale_date", "store_id")
    return (
        find_key_conflicts(headers, ["sale_id"])
        .filter("n_versions > 1")
        .withColumnRenamed("n_rows", "n_lines")
    )


def imputation_impact(cleaning: Cleaning) -> DataFrame:
    """Summarize the sale lines and revenue affected by missing values, per category.

    Revenue at the imputed median price is an estimate, lines with no quantity contribute no revenue,
    and undated revenue is excluded from all date-based reports.
    """
    is_price_imputed = col("price_filled")
    is_undated = col("undated")
    price_flags = cleaning.deduplicated["products"].selectExpr(
        "product_id", "price IS NULL AS price_filled"
    )
    return (
        DerivedWarehouse(cleaning)
        .product_totals(
            isnull("sale_date").alias("undated"),
            no_quantity=F.sum("quantity_missing_flag"),
        )
        .join(price_flags, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            sum_or_zero("revenue").alias("revenue"),
            sum_if(is_price_imputed, "n_lines").alias("lines_at_median_price"),
            sum_if(is_price_imputed, "revenue").alias("revenue_at_median_price"),
            F.sum("no_quantity").alias("lines_without_quantity"),
            sum_if(is_undated, "n_lines").alias("undated_lines"),
            sum_if(is_undated, "revenue").alias("undated_revenue"),
        )
        .withColumn("guessed_share", ratio("revenue_at_median_price", "revenue"))
    )


def find_reporting_gaps(
    warehouse: Warehouse, min_expected_sales: float = MIN_EXPECTED_SALES
) -> DataFrame:
    """Find date ranges in which a store reported no sales but very likely made some.

    Expected sales are the store's baseline share of chain-wide sales on those days, so holidays, slow
    seasons and short gaps at small stores are not flagged. Distinct sales are counted because lines
    are clustered by sale. Every window partition here holds at most one row per date.

    A gap that extends to the chain's last trading day is marked `ongoing`: either the store has closed
    or its exports have stopped.
    """
    sales_per_day = (
        warehouse.lines()
        .filter("sale_date IS NOT NULL")
        .groupBy("store_id", "sale_date")
        .agg(count_distinct("sale_id").alias("n_sales"))
    )
    daily_store_sales = materialize(sales_per_day, "store-days")
    daily_chain_sales = (
        daily_store_sales.groupBy("sale_date")
        .agg(F.sum("n_sales").alias("chain_sales"))
        .withColumn(
            "chain_through", F.sum("chain_sales").over(Window.orderBy("sale_date"))
        )
        .selectExpr(
            "sale_date",
            "chain_through - chain_sales AS chain_before",
            "chain_through",
            "max(chain_through) OVER () AS chain_total",
            "max(sale_date) OVER () AS last_day",
        )
    )

    store_window = Window.partitionBy("store_id")
    date_window = store_window.orderBy("sale_date")
    chain_sales_while_open = F.max("chain_through").over(store_window) - F.min(
        "chain_before"
    ).over(store_window)
    baseline_share = ratio(F.sum("n_sales").over(store_window), chain_sales_while_open)
    chain_sales_in_gap = coalesce(
        lead("chain_before").over(date_window), "chain_total"
    ) - col("chain_through")
    next_sale_date = lead("sale_date").over(date_window)
    gap_end = coalesce(date_sub(next_sale_date, 1), "last_day")
    return (
        lookup_join(daily_store_sales, daily_chain_sales, "sale_date")
        .select(
            "store_id",
            date_add("sale_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "sale_date").alias("n_days"),
            (baseline_share * chain_sales_in_gap).alias("expected_sales"),
            next_sale_date.isNull().alias("ongoing"),
        )
        .filter((col("n_days") > 0) & (col("expected_sales") >= min_expected_sales))
    )
