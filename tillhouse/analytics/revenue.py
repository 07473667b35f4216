"""Revenue breakdowns by category, region and sale line value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    flatten,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    var_pop,
    year,
)

from tillhouse.functions.arithmetic import as_double, pooled_stddev, ratio, sum_if
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.frames import union_all
from tillhouse.plans.features import REVENUE_BUCKETS, revenue_bucket
from tillhouse.plans.warehouse import Warehouse


def aggregate_product_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute the product-level aggregates shared by the category, product age and early failure reports."""
    return warehouse.product_totals(quantity_variance=var_pop("quantity")).select(
        "product_id",
        "category_id",
        "price",
        "product_age_yrs",
        "n_lines",
        "units",
        "revenue",
        "quantity_variance",
    )


def category_revenue(
    warehouse: Warehouse, product_metrics: DataFrame | None = None
) -> DataFrame:
    """Return total revenue per category in descending order, with the mean and standard deviation per line."""
    price = as_double("price")
    mean = ratio("units", "n_lines") * price
    variance = col("quantity_variance") * price * price
    totals = (
        (
            aggregate_product_metrics(warehouse)
            if product_metrics is None
            else product_metrics
        )
        .groupBy("category_id")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"), F.sum("n_lines")).alias("avg_txn_revenue"),
            pooled_stddev(col("n_lines"), mean, variance).alias("revenue_volatility"),
        )
    )
    return warehouse.category.join(totals, "category_id").orderBy(
        desc_nulls_last("total_revenue"), "category_id"
    )


def revenue_bucket_mix(warehouse: Warehouse) -> DataFrame:
    """Return each price tier's line counts by revenue bucket and its share of total revenue."""
    bucket = revenue_bucket(expr("quantity * price"))
    counts = [
        sum_if(col("bucket") == label, "n_lines").alias(f"n_{label}")
        for label in (*REVENUE_BUCKETS, "negative", "unbucketed")
    ]
    global_window = Window.partitionBy()
    return (
        warehouse.product_totals("quantity")
        .withColumn("bucket", coalesce(bucket, lit("unbucketed")))
        .groupBy("price_bucket")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *counts,
            F.sum("revenue").alias("revenue"),
        )
        .withColumn(
            "revenue_share", ratio("revenue", F.sum("revenue").over(global_window))
        )
    )


def _cube_grouping_keys(cell: Column) -> Column:
    """Return an array of the four cube grouping keys for a (region, category) cell."""
    region = cell["store_region"]
    category = cell["category_id"]
    null_key = lit(None).cast("string")
    grouping_sets = {
        "region_category": (region, category),
        "region": (region, null_key),
        "category": (null_key, category),
        "total": (null_key, null_key),
    }
    return array(
        *[
            struct(
                lit(grain).alias("grain"),
                region_key.alias("store_region"),
                category_key.alias("category_id"),
            )
            for grain, (region_key, category_key) in grouping_sets.items()
        ]
    )


def region_category_subtotals(warehouse: Warehouse) -> DataFrame:
    """Aggregate lines, distinct sales, units and revenue by region and category, with subtotals and a grand total.

    A cube with a distinct count would shuffle every line four times. Instead, sales are counted by
    their set of (region, category) cells, and only the distinct sets are exploded into grouping sets.
    """
    lines = warehouse.lines("store_region", "category_id")
    cell = struct("store_region", "category_id")
    additive_metrics = (
        lines.groupBy("store_region", "category_id")
        .agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum("total_revenue").alias("revenue"),
        )
        .select(array(cell).alias("cells"), "n_lines", "units", "revenue")
    )
    sale_counts = (
        lines.groupBy("sale_id")
        .agg(sort_array(collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("n_sales"))
    )
    metric_cols = ["n_lines", "n_sales", "units", "revenue"]
    return (
        union_all([additive_metrics, sale_counts])
        .select(
            inline(array_distinct(flatten(transform("cells", _cube_grouping_keys)))),
            *metric_cols,
        )
        .groupBy("grain", "store_region", "category_id")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )


def line_revenue_percentiles(
    warehouse: Warehouse,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return approximate percentiles of line revenue per category, for evaluating the bucket thresholds."""
    fractions = [percent / 100 for percent in percents]
    percentiles = percentile_approx(
        as_double("total_revenue"), fractions, round(1 / rank_error)
    )
    return (
        warehouse.lines("category_id")
        .groupBy("category_id")
        .agg(count("*").alias("n_lines"), percentiles.alias("percentiles"))
        .select("*", posexplode(lit(list(percents))).alias("position", "pct"))
        .selectExpr("category_id", "pct", "n_lines", "percentiles[position] AS revenue")
    )


def regional_variety(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct product and sale counts per region and year. A null year marks the all-years rollup.

    The rollup merges the yearly HyperLogLog sketches, so the lines are scanned once.
    """
    yearly_sketches = (
        warehouse.lines("store_region")
        .filter("sale_date IS NOT NULL")
        .groupBy("store_region", year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("n_lines"),
            distinct_sketch(col("product_id")).alias("products"),
            distinct_sketch(col("sale_id")).alias("sales"),
        )
    )
    grouping_sets = [["store_region", "sale_year"], ["store_region"]]
    return yearly_sketches.groupingSets(grouping_sets, "store_region", "sale_year").agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("products")).alias("approx_products"),
        hll_sketch_estimate(hll_union_agg("sales")).alias("approx_sales"),
    )
