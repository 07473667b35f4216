"""Silver-to-Gold feature transformations."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc_nulls_last, rank, when

from tillhouse.functions.arithmetic import rounded_percent
from tillhouse.functions.dates import years_since
from tillhouse.functions.labels import (
    label_by_membership,
    label_by_sign,
    label_by_threshold,
)
from tillhouse.operators.dedupe import deduplicate_by_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import range_slices, with_trailing_sum
from tillhouse.schema import SALES, TOTAL_AMOUNT

# Exclusive lower bounds, in dollars, of the line revenue and product price buckets.
REVENUE_BUCKETS = {"high": 3000, "medium": 750, "low": 0}
PRICE_BUCKETS = {"premium": 1500, "midrange": 500, "budget": 0}

# Countries by sales region, using the standardized Silver country names.
REGIONS = {
    "APAC": (
        "australia",
        "china",
        "japan",
        "singapore",
        "south korea",
        "taiwan",
        "thailand",
    ),
    "EU": (
        "austria",
        "france",
        "germany",
        "italy",
        "netherlands",
        "spain",
        "united kingdom",
    ),
    "ME": ("uae",),
    "NA": ("canada", "mexico", "united states"),
    "SA": ("colombia",),
    "UNKNOWN": ("unknown",),
}

# A claim made from 1 to this many days after the sale is an early failure.
EARLY_FAILURE_DAYS = 89

TRAILING_LINES = 7


def product_features(
    products: DataFrame, as_of: date, price_buckets: Mapping[str, float] = PRICE_BUCKETS
) -> DataFrame:
    """Add each product's price tier and its age in years on the given date."""
    return products.withColumns(
        {
            "price_bucket": label_by_threshold(col("price"), price_buckets),
            "product_age_yrs": years_since("launch_date", as_of),
        }
    )


def with_region(
    stores: DataFrame, regions: Mapping[str, Sequence[str]] = REGIONS
) -> DataFrame:
    """Add each store's sales region, or null if its country is unmapped."""
    return stores.withColumn(
        "store_region", label_by_membership(col("country"), regions)
    )


def with_revenue(sales: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Add exact line revenue and the given product columns, dropping lines with unknown products."""
    prices = products.selectExpr("product_id", "price AS _unit_price", *attributes)
    return lookup_join(sales, prices, "product_id").selectExpr(
        *sales.columns, "quantity * _unit_price AS total_revenue", *attributes
    )


def revenue_bucket(
    revenue: Column, thresholds: Mapping[str, float] = REVENUE_BUCKETS
) -> Column:
    """Return a line's revenue bucket, with 'negative' below zero and null for exactly zero."""
    return when(revenue < 0, "negative").otherwise(
        label_by_threshold(revenue, thresholds)
    )


def sale_features(
    lines: DataFrame,
    sample_source: DataFrame | None = None,
    revenue_buckets: Mapping[str, float] = REVENUE_BUCKETS,
) -> DataFrame:
    """Add transaction type, revenue bucket and trailing revenue to lines with `total_revenue`.

    Despite its name, `rolling_7_day_rev` stays within one day: it sums the current line and the six
    preceding it by (sale_id, product_id). High-volume days are split across tasks. Range boundaries
    are sampled from `sample_source` if given: a cheaper table with approximately the same lines.
    """
    partition_cols = ["sale_date"]
    order_cols = ["sale_id", "product_id"]
    slices = range_slices(
        lines if sample_source is None else sample_source, partition_cols, order_cols
    )
    return with_trailing_sum(
        lines,
        "rolling_7_day_rev",
        "total_revenue",
        partition_cols,
        order_cols,
        TRAILING_LINES,
        slices,
    ).select(
        *SALES.silver_schema.names,
        "total_revenue",
        label_by_sign(col("quantity"), "sale", "return").alias("txn_type"),
        revenue_bucket(col("total_revenue"), revenue_buckets).alias("rev_bucket"),
        col("rolling_7_day_rev").cast(TOTAL_AMOUNT),
    )


def rank_stores(stores: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each store's region, its `totals` columns and its regional rank by `total_store_revenue`."""
    rank_window = Window.partitionBy("store_region").orderBy(
        desc_nulls_last("total_store_revenue")
    )
    return (
        with_region(stores)
        .join(totals, "store_id", "left")
        .withColumn("rank_by_region", rank().over(rank_window))
    )


def store_features(stores: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each store's region, revenue and regional rank. Stores with no sales rank last."""
    revenue = F.sum("total_revenue").alias("total_store_revenue")
    return rank_stores(stores, lines.groupBy("store_id").agg(revenue))


def select_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each sale, ordered by sale_date and then product_id."""
    return deduplicate_by_key(lines, ["sale_id"], order=["sale_date", "product_id"])


def select_claimed_lines(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sale_id, sale_date and product_id for lines whose sale has a claim."""
    projected = lines.select("sale_id", "sale_date", "product_id")
    return lookup_join(
        projected, claims.select("sale_id").distinct(), "sale_id", "left_semi"
    )


def claim_features(
    claims: DataFrame, lines: DataFrame, early_failure_days: int = EARLY_FAILURE_DAYS
) -> DataFrame:
    """Add each claim's product, days since the sale and early-failure flag.

    A claim references a sale rather than a line, so it joins to the sale's first line to avoid
    fan-out. Unmatched claims are dropped. The output of `select_claimed_lines` suffices for `lines`.
    """
    days_to_claim = datediff("claim_date", "sale_date")
    return lookup_join(claims, select_first_lines(lines), "sale_id").select(
        *claims.columns,
        "product_id",
        days_to_claim.alias("days_to_claim"),
        when(days_to_claim.between(1, early_failure_days), 1)
        .otherwise(0)
        .alias("is_early_failure"),
    )


def with_claim_percentage(claims: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Add the product's claim rate, as a percentage of its `n_lines`, to each claim."""
    percentages = (
        claims.groupBy("product_id")
        .agg(count("*").alias("n_claims"))
        .join(line_counts, "product_id")
        .select(
            "product_id",
            rounded_percent(col("n_claims"), col("n_lines")).alias(
                "claim_pct_per_product"
            ),
        )
    )
    return lookup_join(claims, percentages, "product_id").select(
        *claims.columns, "claim_pct_per_product"
    )
