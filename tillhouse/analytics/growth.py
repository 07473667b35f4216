"""Revenue growth analysis: like-for-like growth and assortment, volume and mix effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tillhouse.analytics.trends import monthly_revenue
from tillhouse.functions.arithmetic import as_double, ratio, sum_if, sum_or_zero
from tillhouse.functions.dates import YEAR_MONTHS, month_number
from tillhouse.plans.warehouse import Warehouse


def like_for_like_growth(warehouse: Warehouse) -> DataFrame:
    """Return year-over-year growth per region and month for stores with sales in both periods.

    This excludes openings and closures. Potentially partial months are also excluded: a store's
    first month, and its last month if the chain has later sales.
    """
    store_window = Window.partitionBy("store_id")
    prev_year_window = store_window.orderBy("month").rangeBetween(
        -YEAR_MONTHS, -YEAR_MONTHS
    )
    is_established = col("month") - YEAR_MONTHS > F.min("month").over(store_window)
    last_month = F.max("month").over(store_window)
    is_closing = (col("month") == last_month) & (
        last_month < F.max("month").over(Window.partitionBy())
    )
    prev_revenue = col("prev_year_revenue")
    comparable_revenue = col("comparable_revenue")
    return (
        monthly_revenue(warehouse, "store_region", "store_id")
        .withColumn("month", month_number("month_start"))
        .withColumn(
            "prev_year_revenue",
            when(is_established & ~is_closing, F.max("revenue").over(prev_year_window)),
        )
        .groupBy("store_region", "month_start")
        .agg(
            count("*").alias("n_stores"),
            F.sum("revenue").alias("revenue"),
            count(prev_revenue).alias("comparable_stores"),
            sum_if(prev_revenue.isNotNull(), "revenue").alias("comparable_revenue"),
            sum_or_zero(prev_revenue).alias("prev_year_revenue"),
        )
        .withColumn(
            "growth",
            when(
                prev_revenue > 0, ratio(comparable_revenue - prev_revenue, prev_revenue)
            ),
        )
    )


def _aggregate_by_product_year(warehouse: Warehouse) -> DataFrame:
    """Return current and prior-year units and revenue per product and year, null for years without sales."""
    aggregates = [
        F.max(when(col("years_ago") == years_ago, col(measure))).alias(prefix + measure)
        for years_ago, prefix in enumerate(["", "prev_"])
        for measure in ("units", "revenue")
    ]
    return (
        warehouse.product_totals(F.year("sale_date").alias("year"))
        .filter("year IS NOT NULL")
        .withColumn("years_ago", explode(lit([0, 1])))
        .groupBy("category_id", "product_id", expr("year + years_ago AS sale_year"))
        .agg(*aggregates)
    )


def revenue_bridge(warehouse: Warehouse) -> DataFrame:
    """Decompose each category's revenue change between consecutive calendar years.

    Four components reconcile `prev_year_revenue` to `revenue`:
        new_products: Revenue from products with no sales in the prior year.
        dropped_products: Revenue lost from products with no sales in the current year.
        volume_effect: Change in units of continuing products, at their prior-year average price.
        mix_effect: The residual, a shift toward higher- or lower-priced products. List prices are constant.

    New and discontinued categories are included, so each year's rows sum to the chain-wide change.
    """
    sold_this_year = isnotnull("units")
    sold_prev_year = isnotnull("prev_units")
    is_continuing = sold_this_year & sold_prev_year
    prev_units = sum_if(is_continuing, "prev_units")
    prev_revenue = sum_if(is_continuing, "prev_revenue")
    units_delta = sum_if(is_continuing, "units") - prev_units
    volume_effect = zeroifnull(units_delta * ratio(prev_revenue, prev_units))
    year = col("sale_year")
    global_window = Window.partitionBy()
    return (
        _aggregate_by_product_year(warehouse)
        .groupBy("category_id", "sale_year")
        .agg(
            sum_or_zero("prev_revenue").alias("prev_year_revenue"),
            sum_if(~sold_prev_year, "revenue").alias("new_products"),
            (-sum_if(~sold_this_year, "prev_revenue")).alias("dropped_products"),
            volume_effect.alias("volume_effect"),
            (
                as_double(sum_if(is_continuing, "revenue") - prev_revenue)
                - volume_effect
            ).alias("mix_effect"),
            sum_or_zero("revenue").alias("revenue"),
        )
        # Exclude the min and max years: the chain's first year and the year after its last.
        .withColumn(
            "comparable",
            (year > F.min(year).over(global_window))
            & (year < F.max(year).over(global_window)),
        )
        .filter("comparable")
        .drop("comparable")
    )
