"""Entry points for the data quality reports.

Each takes a session and a folder, which is either a lake with all three layers or a folder of raw
Parquet exports.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import Tables, union_labelled
from tillhouse.operators.integrity import ForeignKey
from tillhouse.operators.profile import compare_profiles, verdicts
from tillhouse.operators.standardize import decimals_as_doubles
from tillhouse.plans.cleaning import Cleaning
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.quality import plausibility, profiles, references, spellings
from tillhouse.sources.lake import SILVER, Lake, open_bronze

# Keys of a wholesale order book in the TPC-H schema, where line items have a composite primary key.
ORDER_BOOK_PRIMARY_KEYS = {
    "lineitem": ["l_orderkey", "l_linenumber"],
    "orders": ["o_orderkey"],
    "part": ["p_partkey"],
    "supplier": ["s_suppkey"],
}
ORDER_BOOK_FOREIGN_KEYS = {
    "lineitem": [
        ForeignKey(("l_orderkey",), "orders", ("o_orderkey",)),
        ForeignKey(("l_partkey",), "part", ("p_partkey",)),
        ForeignKey(("l_suppkey",), "supplier", ("s_suppkey",)),
    ]
}


def _clean(spark: SparkSession, folder: str) -> Cleaning:
    return Cleaning(open_bronze(spark, folder))


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, duplicate rows, duplicate IDs and invalid foreign keys in the five exports."""
    return profiles.profile_star(_clean(spark, folder).standardized)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a lightweight profile of every column: exact null counts and approximate distinct counts."""
    return profiles.estimate_star_profile(_clean(spark, folder).standardized)


def composite_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the data quality of an order book stored as lineitem, orders, part and supplier tables."""
    tables = {
        name: spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ORDER_BOOK_PRIMARY_KEYS
    }
    return profiles.profile_schema(
        tables, ORDER_BOOK_PRIMARY_KEYS, ORDER_BOOK_FOREIGN_KEYS
    )


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned foreign key values and the number of rows each affects."""
    return profiles.find_orphan_values(_clean(spark, folder).standardized)


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, distinguishing exact duplicates from conflicting rows."""
    return profiles.find_duplicate_keys(_clean(spark, folder).standardized)


def foreign_key_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Label each raw claim with the status of its sale: valid, dropped, unknown or missing."""
    return references.claims_with_sale_status(_clean(spark, folder))


def cascade_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cascading loss of products, sales and claims caused by each missing category."""
    return decimals_as_doubles(
        references.missing_category_losses(_clean(spark, folder))
    )


def date_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report cleaned rows with out-of-order dates: sales before the launch and claims before the sale."""
    return plausibility.find_out_of_order_dates(open_warehouse(spark, folder))


def inconsistent_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales whose lines have conflicting dates or stores, a sign of reused receipt numbers."""
    return plausibility.inconsistent_sales(open_warehouse(spark, folder))


def imputation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how imputed prices, missing quantities and missing dates affect each category's revenue."""
    return decimals_as_doubles(plausibility.imputation_impact(_clean(spark, folder)))


def store_reporting_gaps(
    spark: SparkSession,
    folder: str,
    min_expected_sales: float = plausibility.MIN_EXPECTED_SALES,
) -> DataFrame:
    """Report statistically unlikely gaps in each store's sales, which may indicate missing exports."""
    return plausibility.find_reporting_gaps(
        open_warehouse(spark, folder), min_expected_sales
    )


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the formats of raw dates and numbers, and how many fail to parse and become null."""
    return spellings.count_parse_outcomes(open_bronze(spark, folder))


def safe_cast_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the result of safely casting each raw price and quantity without cleaning it first."""
    return spellings.cast_numbers_without_repair(open_bronze(spark, folder))
