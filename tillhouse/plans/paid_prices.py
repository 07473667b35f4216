"""Enrich sale lines with point-of-sale (POS) prices and matching promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    isnull,
    least,
    lower,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_filter import might_match
from tillhouse.operators.standardize import standardize
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import SALE_PRICE_COLUMNS, SALES
from tillhouse.sources.scratch import materialize


def paid_lines(
    warehouse: Warehouse, sale_prices: DataFrame, *attributes: str
) -> DataFrame:
    """Return all lines with paid price, paid revenue, discount and the given product or store columns.

    If a line has multiple POS records, the lowest price is used. If it has none, it falls back to
    the list price and is flagged.
    """
    pos_prices = (
        standardize(sale_prices, SALE_PRICE_COLUMNS)
        .groupBy(*SALES.key)
        .agg(F.min("paid_price").alias("charged"))
    )
    return warehouse.lines_with(pos_prices, "price", *attributes).selectExpr(
        *SALES.key,
        "sale_date",
        "store_id",
        "quantity",
        "total_revenue",
        "coalesce(charged, price) AS paid_price",
        "int(charged IS NULL) AS paid_price_missing_flag",
        "quantity * paid_price AS paid_revenue",
        "total_revenue - paid_revenue AS discount",
        *attributes,
    )


def chain_wide_days(promotions: DataFrame) -> DataFrame:
    """Return the dates, as `sale_date`, of promotions that cover all products in all stores."""
    chain_wide = promotions.filter(
        "store_ids IS NULL AND product_ids IS NULL AND start_date <= end_date"
    )
    return chain_wide.select(
        explode(sequence("start_date", "end_date")).alias("sale_date")
    )


def with_standardized_lists(promotions: DataFrame) -> DataFrame:
    """Normalize the store and product ID arrays to match Silver, removing nulls and duplicates."""

    def normalize_ids(name: str) -> Column:
        return array_distinct(array_compact(transform(name, lambda x: lower(trim(x)))))

    return promotions.withColumns(
        {name: normalize_ids(name) for name in ("store_ids", "product_ids")}
    )


def _select_all_product_promotions(active_promotions: DataFrame) -> DataFrame:
    """Return the lowest all-product `promotion_id` per day, both chain-wide and for each listed store.

    The result has at most one entry per day and store, even when promotions overlap. It is materialized
    because Spark would otherwise base its broadcast decision on the size of the promotion calendar.
    """
    is_chain_wide = isnull("store_id")
    store_entry = when(~is_chain_wide, struct("store_id", "promotion_id"))
    daily_promotions = (
        active_promotions.filter("product_ids IS NULL")
        .selectExpr(
            "promotion_id",
            "sale_date",
            "explode(coalesce(store_ids, array(string(NULL)))) AS store_id",
        )
        .groupBy("sale_date", "store_id")
        .agg(F.min("promotion_id").alias("promotion_id"))
        .groupBy("sale_date")
        .agg(
            F.min(when(is_chain_wide, col("promotion_id"))).alias("_chain_wide"),
            map_from_entries(sort_array(collect_list(store_entry))).alias("_by_store"),
        )
    )
    return materialize(daily_promotions, "daily-promotions")


def _with_product_promotion(
    lines: DataFrame, active_promotions: DataFrame
) -> DataFrame:
    """Add the lowest `promotion_id` that lists each line's product and covers its date and store.

    Products and stores are joined separately to avoid replicating store arrays for each product and
    date. Only lines that might match a promoted (product, date) pair are shuffled.
    """
    join_keys = ["product_id", "sale_date"]
    promo_products = active_promotions.selectExpr(
        "promotion_id",
        "sale_date",
        "store_ids IS NULL AS everywhere",
        "explode(product_ids) AS product_id",
    )
    promo_stores = active_promotions.selectExpr(
        "promotion_id",
        "sale_date",
        "true AS in_store",
        "explode(store_ids) AS store_id",
    )
    is_candidate = might_match(
        promo_products.select(*join_keys), promo_products.count()
    )
    candidates = lines.filter(is_candidate).withColumn(
        "_place", struct(*join_keys, "store_id")
    )
    # Force sort-merge joins: Spark's size estimate ignores exploded rows, so it might broadcast them.
    matches = (
        candidates.select("_place.*")
        .distinct()
        .join(promo_products.hint("merge"), join_keys)
        .join(
            promo_stores.hint("merge"),
            ["promotion_id", "sale_date", "store_id"],
            "left",
        )
        .filter("everywhere OR in_store")
        .groupBy(struct(*join_keys, "store_id").alias("_place"))
        .agg(F.min("promotion_id").alias("promotion_id"))
    )
    return (
        lookup_join(candidates, matches.hint("merge"), "_place", "left")
        .drop("_place")
        .unionByName(lines.filter(~is_candidate), allowMissingColumns=True)
    )


def with_promotion(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Add the lowest `promotion_id` that covers each line's date, product and store, or null.

    Promotions are first exploded by trading day, so every join is an equi-join and none duplicates
    a sale line. Triggers Spark jobs and scans `lines` several times.
    """
    active_promotions = (
        with_standardized_lists(promotions)
        .withColumn("days", lines.agg(collect_set("sale_date")).scalar())
        .selectExpr(
            "*",
            "explode(filter(days, day -> day >= start_date AND day <= end_date)) AS sale_date",
        )
    )
    enriched = _with_product_promotion(lines, active_promotions)
    min_promotion_id = least(
        "promotion_id", "_chain_wide", try_element_at("_by_store", col("store_id"))
    )
    return lookup_join(
        enriched, _select_all_product_promotions(active_promotions), "sale_date", "left"
    ).select(*lines.columns, min_promotion_id.alias("promotion_id"))
