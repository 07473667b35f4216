"""Find revenue opportunities for weak stores by benchmarking them against strong stores in their region.

A gain is the extra revenue a store would have earned over its history by matching its peers on a
single metric, assuming median units per line. It is used to rank suggestions and is not a causal estimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    lit,
    median,
    percentile,
    row_number,
    sequence,
    size,
    sqrt,
    var_pop,
    zeroifnull,
)

from tillhouse.analytics.baskets import category_cooccurrence
from tillhouse.functions.arithmetic import as_double, pooled_stddev, ratio
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize

# A shortfall is significant only if it reaches this many standard deviations of sampling noise.
MIN_Z_SCORE = 2

_UNMAPPED = "UNMAPPED"
_PEER_GROUP_KEYS = ["store_region", "category_id"]
_TIER_KEYS = ["store_region", "peer_share"]


def _select_purchases(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.lines("store_region", "category_id", "price")
        .filter("quantity > 0 AND price > 0")
        .select(
            "sale_id",
            "sale_date",
            "store_id",
            coalesce("store_region", lit(_UNMAPPED)).alias("store_region"),
            "product_id",
            "category_id",
            as_double("price").alias("price"),
            col("quantity").alias("units"),
        )
    )


def _aggregate_store_categories(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("store_id", *_PEER_GROUP_KEYS).agg(
        count("*").alias("lines"),
        median("units").alias("typical_units"),
        expr("sum(units * price) AS revenue"),
        avg("price").alias("price"),
        var_pop("price").alias("price_variance"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )


def _flag_weak_stores(category_stats: DataFrame) -> DataFrame:
    """Flag stores whose revenue per day, from first sale to last, is below the regional median."""
    region_window = Window.partitionBy("store_region")
    days_open = datediff(F.max("last_day"), F.min("first_day")) + 1
    return (
        category_stats.groupBy("store_region", "store_id")
        .agg(
            F.sum("lines").alias("store_lines"),
            F.round(ratio(F.sum("revenue"), days_open), 2).alias("per_day"),
        )
        .withColumn(
            "weak", col("per_day") < percentile("per_day", 0.5).over(region_window)
        )
    )


def _is_significant_shortfall(observed: Column, expected: Column) -> Column:
    return expected - observed >= sqrt(expected) * MIN_Z_SCORE


def _suggestion_columns(
    subject: Column, store_value: Column, peer_value: Column, gain: Column
) -> list[Column | str]:
    return [
        "store_id",
        *_PEER_GROUP_KEYS,
        subject.alias("subject"),
        store_value.alias("store_value"),
        peer_value.alias("peer_value"),
        F.round(gain, 2).alias("estimated_gain"),
    ]


def _rank_peer_products(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank the products sold by strong stores by line revenue, within tiers of equal peer share.

    A significant shortfall requires at least MIN_Z_SCORE ** 2 expected lines, so products that fall
    below that threshold even in the region's busiest weak store are filtered out.
    """
    region_stats = stores.groupBy("store_region").agg(
        expr("sum(IF(NOT weak, store_lines, 0)) AS peer_lines"),
        expr("max(IF(weak, store_lines, 0)) AS most_weak_lines"),
    )
    peer_products = (
        purchases.filter("NOT weak")
        .groupBy(*_PEER_GROUP_KEYS, "product_id")
        .agg(
            count("*").alias("lines"),
            expr("round(median(units) * max(price), 3) AS line_revenue"),
        )
    )
    window = Window.partitionBy(*_TIER_KEYS).orderBy(
        desc("line_revenue"), "category_id", "product_id"
    )
    return (
        lookup_join(peer_products, region_stats, "store_region")
        .withColumn("peer_share", ratio("lines", "peer_lines"))
        .filter(expr("peer_share * most_weak_lines") >= MIN_Z_SCORE**2)
        .select(
            *_TIER_KEYS,
            "category_id",
            "product_id",
            "line_revenue",
            row_number().over(window).alias("rank")
        )
    )


def _find_assortment_gaps(purchases: DataFrame, stores: DataFrame, k: int) -> DataFrame:
    """Find products whose share of lines is significantly lower in a weak store than among its peers.

    Products the store sells are scored directly. Within a tier, unsold products differ only in line
    revenue, so only the `k` highest-ranked ones per tier are candidates for the store's top `k`.
    """
    peer_products = materialize(_rank_peer_products(purchases, stores), "staples")
    weak_stores = stores.filter("weak")
    counts = (
        purchases.filter("weak")
        .groupBy("store_region", "store_id", "product_id")
        .agg(count("*").alias("sold"))
    )
    stocked = materialize(
        lookup_join(counts, peer_products, ["store_region", "product_id"]), "stocked"
    )

    stocked_ranks = coalesce("taken", array().cast("array<int>"))
    top_missing_ranks = F.slice(
        array_except(sequence(lit(1), size(stocked_ranks) + k), stocked_ranks), 1, k
    )
    ranks_by_tier = stocked.groupBy("store_id", *_TIER_KEYS).agg(
        collect_list("rank").alias("taken")
    )
    unstocked = (
        weak_stores.join(peer_products.select(*_TIER_KEYS).distinct(), "store_region")
        .filter(expr("peer_share * store_lines") >= MIN_Z_SCORE**2)
        .join(ranks_by_tier, ["store_id", *_TIER_KEYS], "left")
        .select(
            "store_id",
            *_TIER_KEYS,
            explode(top_missing_ranks).alias("rank"),
            lit(0).alias("sold")
        )
    )
    candidates = stocked.unionByName(
        lookup_join(unstocked, peer_products, [*_TIER_KEYS, "rank"])
    )
    observed = col("sold")
    expected = expr("peer_share * store_lines")
    return (
        lookup_join(
            candidates, weak_stores.select("store_id", "store_lines"), "store_id"
        )
        .filter(_is_significant_shortfall(observed, expected))
        .select(
            _suggestion_columns(
                col("product_id"),
                ratio(observed, "store_lines"),
                col("peer_share"),
                (expected - observed) * col("line_revenue"),
            )
        )
    )


def _compute_peer_benchmarks(category_stats: DataFrame) -> DataFrame:
    lines, price = col("lines"), col("price")
    return (
        category_stats.filter("NOT weak")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(
            ratio(F.sum(lines * price), F.sum(lines)).alias("peer_price"),
            pooled_stddev(lines, price, col("price_variance")).alias("price_spread"),
            ratio(F.sum(lines * price * col("typical_units")), F.sum(lines)).alias(
                "line_revenue"
            ),
        )
    )


def _find_price_gaps(category_stats: DataFrame) -> DataFrame:
    """Find categories where a weak store's mean list price per line is significantly below its peers'."""
    gap = expr("peer_price - price")
    gain = gap * expr("lines * typical_units")
    return (
        category_stats.filter("weak")
        .join(_compute_peer_benchmarks(category_stats), _PEER_GROUP_KEYS)
        .filter(gap * sqrt("lines") > col("price_spread") * MIN_Z_SCORE)
        .select(
            _suggestion_columns(
                lit(None).cast("string"), col("price"), col("peer_price"), gain
            )
        )
    )


def _find_bundle_gaps(pairs: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Find category pairs whose attach rate is significantly lower in a weak store than among its peers."""
    pair_keys = ["category_id", "attached_category_id"]
    category_baskets = F.max(
        expr("IF(category_id = attached_category_id, n_both, NULL)")
    )
    attached_revenue = _compute_peer_benchmarks(category_stats).selectExpr(
        "store_region", "category_id AS attached_category_id", "line_revenue"
    )
    peer_rates = (
        pairs.filter("NOT weak")
        .groupBy("store_region", *pair_keys)
        .agg(F.sum("n_both").alias("n_both"))
        .withColumn(
            "peer_rate",
            ratio(
                "n_both", category_baskets.over(Window.partitionBy(*_PEER_GROUP_KEYS))
            ),
        )
        .filter("category_id <> attached_category_id")
        .drop("n_both")
        .join(attached_revenue, ["store_region", "attached_category_id"])
    )
    weak_store_pairs = pairs.filter("weak")
    observed = zeroifnull("n_both")
    expected = expr("peer_rate * baskets")
    return (
        weak_store_pairs.filter("category_id = attached_category_id")
        .selectExpr("store_id", *_PEER_GROUP_KEYS, "n_both AS baskets")
        .join(peer_rates, _PEER_GROUP_KEYS)
        .join(
            weak_store_pairs.select("store_id", *pair_keys, "n_both"),
            ["store_id", *pair_keys],
            "left",
        )
        .filter(_is_significant_shortfall(observed, expected))
        .select(
            _suggestion_columns(
                col("attached_category_id"),
                ratio(observed, "baskets"),
                col("peer_rate"),
                (expected - observed) * col("line_revenue"),
            )
        )
    )


def store_opportunities(warehouse: Warehouse, k: int = 3) -> DataFrame:
    """Return the top `k` suggestions by estimated gain per weak store and lever, with supporting metrics.

    Each lever's action, and the metric reported in `store_value` and `peer_value`:
        range: Stock or promote the product in `subject`; its share of all lines.
        bundle: Cross-sell the category in `subject` with `category_id`; the attach rate.
        price: Upsell to higher-priced products in the category; the mean list price per line.
            For the effect of repricing, see `analytics.pricing.price_elasticity`.
    """
    purchases = materialize(_select_purchases(warehouse), "purchases")
    category_stats = materialize(
        _aggregate_store_categories(purchases), "store-categories"
    )
    pairs = materialize(
        category_cooccurrence(purchases, by=["store_region", "store_id"]), "store-pairs"
    )
    stores = materialize(_flag_weak_stores(category_stats), "rated-stores")

    def with_weak_flag(df: DataFrame) -> DataFrame:
        return lookup_join(df, stores.select("store_id", "weak"), "store_id")

    levers = {
        "range": _find_assortment_gaps(with_weak_flag(purchases), stores, k),
        "bundle": _find_bundle_gaps(
            with_weak_flag(pairs), with_weak_flag(category_stats)
        ),
        "price": _find_price_gaps(with_weak_flag(category_stats)),
    }
    window = Window.partitionBy("store_id", "lever").orderBy(
        desc("estimated_gain"), "category_id", "subject"
    )
    return (
        union_labelled(levers, "lever")
        .filter("estimated_gain > 0")
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= k)
    )
