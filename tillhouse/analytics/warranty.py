"""Product failure rates and time to failure, based on warranty claims."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    expr,
    lead,
    least,
    lit,
    percentile,
    product,
    sqrt,
    trunc,
    when,
)

from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.dates import YEAR_DAYS
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.features import EARLY_FAILURE_DAYS, select_first_lines
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize

# A second claim within this many days suggests that the first didn't solve the problem.
REPEAT_DAYS = 90


def claims_with_category(warehouse: Warehouse) -> DataFrame:
    """Add the product's category_id to each claim."""
    categories = warehouse.products.select("product_id", "category_id")
    return lookup_join(warehouse.claims, categories, "product_id")


def sale_outcomes(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return the first line of each sale, with `wait` and `failed_early` added.

    `wait` is the number of days to the first claim after the sale date, or null if there is none.
    Claims are pre-aggregated to their distinct dates per sale, so both sides of the join have one
    row per sale regardless of the number of claims.
    """
    columns = dict.fromkeys(
        ["sale_id", "sale_date", "product_id", "quantity", *attributes]
    )
    claim_dates = warehouse.filed_claims.groupBy("sale_id").agg(
        collect_set("claim_date").alias("days")
    )
    first_claim_date = array_min(
        F.filter("days", lambda claim_date: claim_date > col("sale_date"))
    )
    return (
        select_first_lines(warehouse.lines(*attributes).select(*columns))
        .join(claim_dates, "sale_id", "left")
        .select(*columns, datediff(first_claim_date, "sale_date").alias("wait"))
        .withColumn(
            "failed_early", coalesce(col("wait") <= EARLY_FAILURE_DAYS, lit(False))
        )
    )


def early_failure_risk(
    warehouse: Warehouse, product_totals: DataFrame | None = None
) -> DataFrame:
    """Return products with claims, ordered by early failures per net unit sold, highest first.

    `avg_days_to_claim` covers all of a product's claims, not only the early ones.
    """
    claim_stats = warehouse.claims.groupBy("product_id").agg(
        F.sum("is_early_failure").alias("early_failures"),
        avg("days_to_claim").alias("avg_days_to_claim"),
    )
    return (
        (warehouse.product_totals() if product_totals is None else product_totals)
        .selectExpr("product_id", "units AS units_sold")
        .join(claim_stats, "product_id")
        .withColumn("early_failure_rate", ratio("early_failures", "units_sold"))
        .orderBy(desc_nulls_last("early_failure_rate"), "product_id")
    )


def claim_rates(warehouse: Warehouse) -> DataFrame:
    """Compute claims per 100 net units and per 100 sale lines for each product sold."""
    claim_counts = warehouse.claims.groupBy("product_id").agg(
        count("*").alias("n_claims")
    )
    scaled_claims = col("n_claims") * 100
    return (
        warehouse.product_totals()
        .join(claim_counts, "product_id", "left")
        .selectExpr(
            "product_id",
            "n_lines",
            "units AS units_sold",
            "zeroifnull(n_claims) AS n_claims",
        )
        .withColumns(
            {
                "claim_pct_per_unit": when(
                    col("units_sold") > 0, ratio(scaled_claims, "units_sold")
                ),
                "claim_pct_per_line": ratio(scaled_claims, "n_lines"),
            }
        )
    )


def claim_cohorts(warehouse: Warehouse) -> DataFrame:
    """Count sales claimed early, within one or two years, or ever, by purchase month."""
    days_to_claim = col("wait")
    return (
        sale_outcomes(warehouse)
        .filter("sale_date IS NOT NULL AND quantity > 0")
        .groupBy(trunc("sale_date", "month").alias("cohort_month"))
        .agg(
            count("*").alias("n_sales"),
            count_if("failed_early").alias("claimed_early"),
            count_if(days_to_claim <= YEAR_DAYS).alias("claimed_in_1_year"),
            count_if(days_to_claim <= 2 * YEAR_DAYS).alias("claimed_in_2_years"),
            count(days_to_claim).alias("claimed_ever"),
        )
        .withColumn("claim_rate", ratio("claimed_ever", "n_sales"))
    )


def repair_status_mix(warehouse: Warehouse) -> DataFrame:
    """Summarize claims by category and repair status, with the exact median days to claim.

    The median is computed from a frequency table of days to claim, whose size is bounded by the date
    range. Statuses are free text and may have high cardinality, so category totals use a join
    instead of a window.
    """
    per_status = (
        claims_with_category(warehouse.of_claimed_sales())
        .groupBy("category_id", "repair_status", "days_to_claim")
        .agg(count("*").alias("claims"), F.sum("is_early_failure").alias("early"))
        .groupBy("category_id", "repair_status")
        .agg(
            F.sum("claims").alias("n_claims"),
            F.sum("early").alias("early_failures"),
            percentile("days_to_claim", 0.5, col("claims")).alias(
                "median_days_to_claim"
            ),
        )
    )
    status_stats = materialize(per_status, "repair-statuses")
    category_totals = status_stats.groupBy("category_id").agg(
        F.sum("n_claims").alias("in_category")
    )
    return lookup_join(status_stats, category_totals, "category_id").select(
        "category_id",
        "repair_status",
        "n_claims",
        ratio("n_claims", "in_category").alias("claim_share"),
        "early_failures",
        "median_days_to_claim",
    )


def repeat_claims(warehouse: Warehouse, within_days: int = REPEAT_DAYS) -> DataFrame:
    """Count dated claims followed by another within `within_days`, by category and repair status.

    The repeat claim must be for the same sale and on a later date. Claims are deduplicated before
    the window, so each window partition has one row per date regardless of the number of claims.
    """
    next_claim_date = lead("claim_date").over(
        Window.partitionBy("sale_id").orderBy("claim_date")
    )
    claims_with_repeat = (
        warehouse.filed_claims.select("sale_id", "claim_date")
        .distinct()
        .withColumn("days_to_next", datediff(next_claim_date, "claim_date"))
        .filter(col("days_to_next") <= within_days)
    )
    dated_claims = claims_with_category(warehouse.of_claimed_sales()).filter(
        "claim_date IS NOT NULL"
    )
    return (
        lookup_join(dated_claims, claims_with_repeat, ["sale_id", "claim_date"], "left")
        .groupBy("category_id", "repair_status")
        .agg(count("*").alias("n_claims"), count("days_to_next").alias("n_repeated"))
        .withColumn("repeat_rate", ratio("n_repeated", "n_claims"))
    )


def life_table(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count purchases leaving the risk set, and the failures among them, by category and age in days.

    A purchase fails at its first claim on or before `as_of`. Otherwise it is right-censored at its
    age on that date.
    """
    observed_days = datediff(lit(as_of), "sale_date")
    return (
        sale_outcomes(warehouse, "category_id")
        .filter((col("quantity") > 0) & (observed_days > 0))
        .groupBy("category_id", least("wait", observed_days).alias("age_days"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("wait") <= observed_days).alias("failures"),
        )
    )


def claim_survival_curve(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier probability that a purchase is still unclaimed, by category and age."""
    category_window = Window.partitionBy("category_id")
    conditional_survival = 1 - ratio("failures", "at_risk")
    return (
        life_table(warehouse, as_of)
        .withColumn(
            "at_risk", F.sum("leaving").over(category_window.orderBy(desc("age_days")))
        )
        .filter("failures > 0")
        .select("category_id", "age_days", "at_risk", "failures")
        .withColumn(
            "survival",
            product(conditional_survival).over(category_window.orderBy("age_days")),
        )
    )


def recall_signals(
    warehouse: Warehouse, min_early_sales: int = 3, min_z: float = 3.0
) -> DataFrame:
    """Find products with significantly more early failures than expected for their category and volume."""
    product_stats = (
        sale_outcomes(warehouse, "category_id")
        .groupBy("product_id", "category_id")
        .agg(count("*").alias("n_sales"), count_if("failed_early").alias("early_sales"))
    )
    category_rates = product_stats.groupBy("category_id").agg(
        ratio(F.sum("early_sales"), F.sum("n_sales")).alias("category_rate")
    )
    rate = col("category_rate")
    observed = col("early_sales")
    expected = col("n_sales") * rate
    return (
        lookup_join(product_stats, category_rates, "category_id")
        .select(
            *product_stats.columns,
            rate,
            expected.alias("expected_early"),
            ratio(observed - expected, sqrt(expected * (1 - rate))).alias("z_score"),
        )
        .filter((observed >= min_early_sales) & (col("z_score") > min_z))
    )


def store_failure_signals(warehouse: Warehouse) -> DataFrame:
    """Compare each store's early failures with the number expected from its category mix.

    The adjustment avoids penalizing stores that sell failure-prone categories. A high `z_score`
    suggests a store-level cause, such as storage, handling or how readily it accepts claims.
    """
    category_window = Window.partitionBy("category_id")
    category_rate = ratio(
        F.sum("early").over(category_window), F.sum("sales").over(category_window)
    )
    observed = F.sum("early")
    expected = expr("sum(sales * rate)")
    stddev = expr("sqrt(sum(sales * rate * (1 - rate)))")
    return (
        sale_outcomes(warehouse, "store_id", "category_id")
        .groupBy("store_id", "category_id")
        .agg(count("*").alias("sales"), count_if("failed_early").alias("early"))
        .withColumn("rate", category_rate)
        .groupBy("store_id")
        .agg(
            F.sum("sales").alias("n_sales"),
            observed.alias("early_sales"),
            expected.alias("expected_early"),
            ratio(observed, expected).alias("failure_ratio"),
            ratio(observed - expected, stddev).alias("z_score"),
        )
    )
