"""Reports on referential integrity violations and the data loss they cause."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.arithmetic import sum_or_zero
from tillhouse.operators.dedupe import count_copies, expand_copies
from tillhouse.operators.frames import Tables, create_local_dataframe, union_all
from tillhouse.operators.integrity import (
    ForeignKey,
    ForeignKeyViolation,
    flag_has_parent,
    find_orphans,
    require_parents,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import might_match
from tillhouse.plans.cleaning import Cleaning
from tillhouse.schema import PRODUCTS, STAR_TABLES, WARRANTY
from tillhouse.sources.scratch import materialize

_VALIDATION_RESULTS_SCHEMA = (
    "stage string, table_name string, column_name string, n_invalid bigint, passed boolean, "
    "rows_passed bigint, message string"
)


def validate_stage_foreign_keys(
    spark: SparkSession, stages: Mapping[str, Tables]
) -> DataFrame:
    """Run strict foreign key validation on each stage's tables and report the results without raising."""

    def check_foreign_key(stage: str, name: str, foreign_key: ForeignKey) -> tuple:
        tables = stages[stage]
        try:
            valid_df = require_parents(
                tables[name], tables[foreign_key.parent], foreign_key
            )
        except ForeignKeyViolation as violation:
            return (
                stage,
                name,
                foreign_key.label,
                violation.n_invalid,
                False,
                0,
                str(violation),
            )
        return stage, name, foreign_key.label, 0, True, valid_df.count(), None

    checks = [
        partial(check_foreign_key, stage, name, foreign_key)
        for stage in stages
        for name, table in STAR_TABLES.items()
        for foreign_key in table.foreign_keys
    ]
    return create_local_dataframe(
        spark, run_concurrently(spark, checks), _VALIDATION_RESULTS_SCHEMA
    )


def claims_with_sale_status(cleaning: Cleaning) -> DataFrame:
    """Return every standardized claim with the status of the sale it references.

    The status is 'missing' if the sale ID is null, 'valid' if the sale is in Silver, 'dropped' if
    cleaning removed all its lines, and 'unknown' if it was never exported.
    """
    (sale_key,) = WARRANTY.foreign_keys
    claims = count_copies(cleaning.standardized["warranty"])
    claims = flag_has_parent(
        claims, cleaning.standardized["sales"], sale_key, "exported"
    )
    silver_sales = cleaning.of_claimed_sales().silver["sales"]
    claims = flag_has_parent(
        claims, silver_sales, replace(sale_key, parent_is_larger=False), "in_silver"
    )
    status = (
        when(isnull("sale_id"), "missing")
        .when(col("in_silver"), "valid")
        .when(col("exported"), "dropped")
        .otherwise("unknown")
    )
    return expand_copies(claims).select(*WARRANTY.columns, status.alias("sale_status"))


def _find_dropped_lines(cleaning: Cleaning, dropped_products: DataFrame) -> DataFrame:
    """Return the sale lines of dropped products in known stores, joined with the product columns."""
    known_stores = cleaning.silver["stores"].select("store_id")
    lines = lookup_join(cleaning.filled["sales"], known_stores, "store_id")
    return lookup_join(lines, dropped_products, "product_id")


def _aggregate_line_losses(
    cleaning: Cleaning, dropped_products: DataFrame
) -> DataFrame:
    """Aggregate dropped lines and revenue by category and sale. Sales that can't have a claim share a null sale_id."""
    lines = _find_dropped_lines(
        cleaning.narrowed_to(dropped_products.select("product_id")), dropped_products
    )
    claimed_sale_ids = cleaning.standardized["warranty"].select("sale_id")
    sale_id = when(
        might_match(claimed_sale_ids, claimed_sale_ids.count()), col("sale_id")
    ).alias("sale_id")
    return lines.groupBy("category_id", sale_id).agg(
        count("*").alias("lines_lost"), expr("sum(quantity * price) AS revenue_lost")
    )


def _count_claims_per_sale(cleaning: Cleaning, sale_ids: DataFrame) -> DataFrame:
    """Count cleaned claims by sale_id. The counts are complete only for the given sales."""
    # Duplicates of a claim may reference different sales, so deduplication must see all of them.
    candidate_claims = cleaning.standardized["warranty"].filter(
        might_match(sale_ids, sale_ids.count())
    )
    claim_ids = materialize(
        candidate_claims.select("claim_id").distinct(), "claims-at-stake"
    )
    return (
        cleaning.narrowed_to(claim_ids)
        .filled["warranty"]
        .groupBy("sale_id")
        .agg(count("*").alias("claims_lost"))
    )


def _find_dropped_claims(cleaning: Cleaning, line_losses: DataFrame) -> DataFrame:
    """Return claim counts for sales whose lines were all dropped, once per responsible category."""
    sale_categories = line_losses.filter("sale_id IS NOT NULL").select(
        "sale_id", "category_id"
    )
    affected_sale_ids = materialize(
        sale_categories.select("sale_id").distinct(), "sales-at-stake"
    )
    silver_sale_ids = (
        cleaning.narrowed_to(affected_sale_ids)
        .silver["sales"]
        .select("sale_id")
        .distinct()
    )
    claim_counts = _count_claims_per_sale(cleaning, affected_sale_ids)
    return lookup_join(
        sale_categories,
        claim_counts.join(silver_sale_ids, "sale_id", "left_anti"),
        "sale_id",
    )


def missing_category_losses(cleaning: Cleaning) -> DataFrame:
    """Summarize the products, lines, revenue and claims dropped from Silver per missing category.

    Lines in unknown stores are excluded, since they would be dropped anyway. Each step of the cascade
    is materialized and filters the input of the next: only the lines of dropped products are cleaned,
    and then only the claims and other lines of the affected sales.
    """
    orphans = find_orphans(
        cleaning.filled["products"], cleaning.silver["category"], *PRODUCTS.foreign_keys
    )
    dropped_products = materialize(
        orphans.select("product_id", "category_id", "price"), "lost-products"
    )
    line_losses = materialize(
        _aggregate_line_losses(cleaning, dropped_products), "lost-lines"
    )
    losses = [
        dropped_products.selectExpr("category_id", "1 AS products_lost"),
        line_losses.drop("sale_id"),
        _find_dropped_claims(cleaning, line_losses).select(
            "category_id", "claims_lost"
        ),
    ]
    metric_columns = ["products_lost", "lines_lost", "revenue_lost", "claims_lost"]
    return (
        union_all(losses)
        .groupBy("category_id")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_columns])
    )
