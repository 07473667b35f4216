"""Entry points for querying and writing the layer tables.

Each takes a session and a folder of raw Parquet exports, or a lake if it needs only the five star
schema tables. Jobs that write use `target`, defaulting to scratch space, and compute their result
from the written data. Amounts are returned as doubles.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from tillhouse.operators.dedupe import count_copies
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.medians import approximate_median
from tillhouse.operators.standardize import decimals_as_doubles
from tillhouse.operators.task_size import task_settings
from tillhouse.plans import paid_prices, recovery
from tillhouse.plans.cleaning import Cleaning, enforce_foreign_keys, fill_gaps
from tillhouse.plans.history import SalesHistory
from tillhouse.plans.warehouse import DEFAULT_AS_OF, DerivedWarehouse, open_warehouse
from tillhouse.schema import PRODUCTS, SALES, STAR_TABLES
from tillhouse.session import session_settings
from tillhouse.sources.lake import BRONZE, GOLD, QUARANTINE, SILVER, Lake, open_bronze
from tillhouse.sources.parquet import (
    read_file_deliveries,
    read_landed_lines,
    read_promotions,
    read_sale_prices,
    read_sales_updates,
    write_table,
)
from tillhouse.sources.scratch import materialize, create_scratch_folder


def _clean(spark: SparkSession, folder: str) -> Cleaning:
    return Cleaning(open_bronze(spark, folder))


def _output(spark: SparkSession, target: str | None) -> str:
    return target or create_scratch_folder(spark, "output")


def _build_sales_history(
    spark: SparkSession, folder: str, cleaning: Cleaning, target: str | None
) -> SalesHistory:
    path = f"{_output(spark, target)}/sales_history"
    history = SalesHistory(spark, path)
    if not history.commits():
        SalesHistory.create(cleaning.silver["sales"], path)
    history.merge(read_sales_updates(spark, folder), cleaning.silver)
    return history


def standardize_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw sale rows with trimmed lowercase IDs, parsed dates and integer quantities."""
    return _clean(spark, folder).standardized["sales"]


def distinct_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct standardized sale rows with their occurrence counts."""
    return count_copies(standardize_sales(spark, folder))


def silver_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per category."""
    return _clean(spark, folder).silver["category"]


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per product in a known category, imputing missing prices with the median."""
    return decimals_as_doubles(_clean(spark, folder).silver["products"])


def approx_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver prices, imputing missing values with a single-pass approximate median."""
    cleaning = _clean(spark, folder)
    products = cleaning.deduplicated["products"].withColumn(
        "price_filled", isnull("price")
    )
    imputed = fill_gaps(PRODUCTS, products, approximate_median)
    valid_products = enforce_foreign_keys(PRODUCTS, imputed, cleaning.silver)
    return decimals_as_doubles(
        valid_products.select("product_id", "price", "price_filled")
    )


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per store, with 'unknown' for a missing name or country."""
    return _clean(spark, folder).silver["stores"]


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned line per sale and product, with missing values flagged and valid foreign keys."""
    return _clean(spark, folder).silver["sales"]


def silver_warranty(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per warranty claim whose sale is in Silver."""
    return _clean(spark, folder).of_claimed_sales().silver["warranty"]


def gold_products(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return Silver products with their price tier and age in years."""
    return decimals_as_doubles(open_warehouse(spark, folder, as_of).products)


def gold_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver stores with their region, total revenue and regional rank."""
    return decimals_as_doubles(open_warehouse(spark, folder).stores)


def gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver sale lines with revenue, transaction type, revenue bucket and trailing revenue."""
    return decimals_as_doubles(open_warehouse(spark, folder).sales)


def gold_warranty(spark: SparkSession, folder: str) -> DataFrame:
    """Return Silver claims with product, days to claim, early-failure flag and product claim rate."""
    return open_warehouse(spark, folder).warranty


def gold_paid_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish every sale line with the price paid, its discount from the list price and its promotion."""
    prices = read_sale_prices(spark, folder)
    path = Lake(spark, _output(spark, target)).path(GOLD, "paid_sales")
    with session_settings(spark, task_settings(prices)):
        paid_sales = materialize(
            paid_prices.paid_lines(open_warehouse(spark, folder), prices),
            "paid-lines",
            compact=True,
        )
        enriched = paid_prices.with_promotion(
            paid_sales, read_promotions(spark, folder)
        )
        return decimals_as_doubles(write_table(enriched, path, compact=True))


def sales_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected lines into stored Silver sales and return the resulting table."""
    return _build_sales_history(spark, folder, _clean(spark, folder), target).read()


def sales_versions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge each batch as a separate version of Silver sales and return an audit of the changes."""
    cleaning = _clean(spark, folder)
    history = _build_sales_history(spark, folder, cleaning, target)
    return decimals_as_doubles(history.audit(cleaning.silver["products"]))
