"""Market basket analysis. A basket consists of the lines of one sale that have a positive quantity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, posexplode, sort_array

from tillhouse.functions.arithmetic import ratio
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.plans.warehouse import Warehouse


def category_cooccurrence(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets (`n_both`) that contain both category_id and attached_category_id.

    A category paired with itself gives its own basket count, and `n_led` sums to the total basket
    count. Baskets are pre-aggregated by their set of categories, so pairs are generated once per
    distinct set rather than per sale or line.
    """
    return (
        purchases.groupBy(*by, "sale_id")
        .agg(sort_array(collect_set("category_id")).alias("categories"))
        .groupBy(*by, "categories")
        .count()
        .select("*", posexplode("categories").alias("first", "category_id"))
        .select("*", posexplode("categories").alias("second", "attached_category_id"))
        .groupBy(*by, "category_id", "attached_category_id")
        .agg(
            expr("sum(count) AS n_both"),
            expr("sum(IF(first + second = 0, count, 0)) AS n_led"),
        )
    )


def category_attach_rate(warehouse: Warehouse) -> DataFrame:
    """Return the attach rate and lift for each ordered pair of categories bought together."""
    pairs = category_cooccurrence(warehouse.lines("category_id").filter("quantity > 0"))
    category_basket_count = F.max(
        expr("IF(category_id = attached_category_id, n_both, NULL)")
    )
    global_window = Window.partitionBy()
    attach_rate = ratio("n_both", "n_baskets")
    return (
        pairs.withColumn("n_all", F.sum("n_led").over(global_window))
        .withColumn(
            "n_baskets", category_basket_count.over(Window.partitionBy("category_id"))
        )
        .withColumn(
            "n_attached",
            category_basket_count.over(Window.partitionBy("attached_category_id")),
        )
        .filter("category_id <> attached_category_id")
        .select(
            "category_id",
            "attached_category_id",
            "n_baskets",
            "n_both",
            attach_rate.alias("attach_rate"),
            ratio(attach_rate, ratio("n_attached", "n_all")).alias("lift"),
        )
    )


def frequent_bundles(warehouse: Warehouse, min_baskets: int = 20) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least `min_baskets` baskets."""
    purchases = warehouse.lines().filter("quantity > 0")
    return frequent_itemsets(
        purchases, "sale_id", "product_id", min_baskets
    ).selectExpr(
        "items AS bundle", "size(items) AS bundle_size", "n_baskets", "support"
    )
