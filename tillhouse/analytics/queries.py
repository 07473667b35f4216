"""Entry points for the business reports.

Each takes a SparkSession and a folder containing either a lake with a completed Gold layer or raw
Parquet exports. Amounts are computed as exact decimals and returned as doubles.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    growth,
    pricing,
    products,
    report,
    revenue,
    trends,
    warranty,
)
from tillhouse.operators.standardize import decimals_as_doubles
from tillhouse.plans.warehouse import DEFAULT_AS_OF, StoredWarehouse, open_warehouse
from tillhouse.schema import PRODUCTS
from tillhouse.sources.parquet import (
    read_file_deliveries,
    read_promotions,
    read_sale_prices,
)
from tillhouse.sources.scratch import create_scratch_folder

DEFAULT_REGION = "APAC"
DEFAULT_START = date(2023, 1, 1)
DEFAULT_END = date(2024, 1, 1)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue per category, with the mean and standard deviation per sale line."""
    return decimals_as_doubles(revenue.category_revenue(open_warehouse(spark, folder)))


def product_age_performance(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return revenue and units sold by product age."""
    warehouse = open_warehouse(spark, folder, as_of)
    return decimals_as_doubles(products.product_age_performance(warehouse))


def early_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return early failures per unit sold, by product."""
    return warranty.early_failure_risk(open_warehouse(spark, folder))


def daily_revenue_trend(
    spark: SparkSession,
    folder: str,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Return daily revenue for a date range, with a rolling sum over seven trading days."""
    warehouse = open_warehouse(spark, folder)
    return decimals_as_doubles(trends.daily_revenue_trend(warehouse, start, end))


def rolling_calendar_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full daily revenue history, with a rolling sum and average over seven calendar days."""
    return decimals_as_doubles(
        trends.rolling_calendar_revenue(open_warehouse(spark, folder))
    )


def demand_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a region's revenue exceeded twice its daily average over the preceding week."""
    return decimals_as_doubles(trends.demand_spikes(open_warehouse(spark, folder)))


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per category."""
    return decimals_as_doubles(
        trends.monthly_category_growth(open_warehouse(spark, folder))
    )


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's year-over-year growth, excluding store openings and closures."""
    return decimals_as_doubles(
        growth.like_for_like_growth(open_warehouse(spark, folder))
    )


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's yearly revenue change into assortment, volume and mix effects."""
    return decimals_as_doubles(growth.revenue_bridge(open_warehouse(spark, folder)))


def smoothed_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's exponentially smoothed daily revenue, for demand planning."""
    return decimals_as_doubles(
        trends.smoothed_store_revenue(open_warehouse(spark, folder))
    )


def store_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each store's monthly revenue."""
    return decimals_as_doubles(
        trends.store_revenue_trend(open_warehouse(spark, folder))
    )


def region_category_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by region and category, with subtotals for both and a grand total."""
    return decimals_as_doubles(
        revenue.region_category_subtotals(open_warehouse(spark, folder))
    )


def revenue_bucket_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of sale lines across revenue buckets for each price tier."""
    return decimals_as_doubles(
        revenue.revenue_bucket_mix(open_warehouse(spark, folder))
    )


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of revenue per sale line in each category."""
    return revenue.line_revenue_percentiles(open_warehouse(spark, folder))


def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct product and sale counts for each region, per year and overall."""
    return revenue.regional_variety(open_warehouse(spark, folder))


def top_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the top `k` products by revenue, with the number of stores that sold each."""
    return decimals_as_doubles(products.top_products(open_warehouse(spark, folder), k))


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's gross sales, returns, net revenue and return rate."""
    return decimals_as_doubles(products.product_returns(open_warehouse(spark, folder)))


def product_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare trailing seven-day revenue with the previous seven days, per product and sale date."""
    return decimals_as_doubles(products.product_momentum(open_warehouse(spark, folder)))


def product_lifecycle_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's monthly and cumulative revenue by months since product launch."""
    return decimals_as_doubles(
        products.product_lifecycle_curve(open_warehouse(spark, folder))
    )


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products with positive revenue and assign each an ABC class."""
    return decimals_as_doubles(
        products.revenue_concentration(open_warehouse(spark, folder))
    )


def category_attach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attach rate and lift for each ordered pair of categories bought together."""
    return baskets.category_attach_rate(open_warehouse(spark, folder))


def frequent_bundles(
    spark: SparkSession, folder: str, min_baskets: int = 20
) -> DataFrame:
    """Return frequent product itemsets as candidates for bundles."""
    return baskets.frequent_bundles(open_warehouse(spark, folder), min_baskets)


def claim_rate_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sold product's warranty claims as a percentage of its units and of its sale lines."""
    return warranty.claim_rates(open_warehouse(spark, folder))


def claim_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales in each monthly cohort that were claimed early, within one year and within two."""
    return warranty.claim_cohorts(open_warehouse(spark, folder))


def repair_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's claims by repair status, with the typical time to claim."""
    return warranty.repair_status_mix(open_warehouse(spark, folder))


def repeat_claims(
    spark: SparkSession, folder: str, within_days: int = warranty.REPEAT_DAYS
) -> DataFrame:
    """Report how often a claim is followed by another within `within_days`, by repair outcome."""
    return warranty.repeat_claims(open_warehouse(spark, folder), within_days)


def claim_survival_curve(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the probability that a purchase remains claim-free over time, per category."""
    return warranty.claim_survival_curve(open_warehouse(spark, folder), as_of)


def recall_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Identify products with a statistically significant excess of early failures."""
    return warranty.recall_signals(open_warehouse(spark, folder))


def store_failure_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Identify stores with more early failures than expected for their category mix."""
    return warranty.store_failure_signals(open_warehouse(spark, folder))


def price_elasticity(
    spark: SparkSession, folder: str, price_factor: float = 0.95
) -> DataFrame:
    """Estimate each category's price elasticity of demand and the revenue impact of repricing."""
    return pricing.price_elasticity(
        open_warehouse(spark, folder), read_sale_prices(spark, folder), price_factor
    )


def store_markdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's rate and cost of selling below list price outside promotions."""
    prices = read_sale_prices(spark, folder)
    promotions = read_promotions(spark, folder)
    return decimals_as_doubles(
        pricing.store_markdowns(open_warehouse(spark, folder), prices, promotions)
    )
