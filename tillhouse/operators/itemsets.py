"""Level-wise frequent itemset mining on DataFrames.

Data stays at one row per basket and item or itemset, so baskets are never collected. MLlib's
FPGrowth isn't used because it collects the frequent items, which here are most of the catalogue,
and recurses once per item of the largest basket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    pmod,
    row_number,
    sort_array,
)

from tillhouse.functions.arithmetic import ratio
from tillhouse.operators.frames import shuffle_partitions, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_ITEMS_PER_SLICE = 100


def _filter_candidate_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Keep items found in at least `min_baskets` multi-item baskets, adding that count `n` and the basket `size`."""
    basket_sizes = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size >= 2")
    )
    multi_item_baskets = lookup_join(basket_items, basket_sizes, "basket")
    item_counts = multi_item_baskets.groupBy("item").agg(count("*").alias("n"))
    return lookup_join(
        multi_item_baskets, item_counts.filter(col("n") >= min_baskets), "item"
    )


def _generate_item_pairs(basket_items: DataFrame, n_spared: int) -> DataFrame:
    """Pair each `item` with the more frequent items (`next`) in a basket, skipping its `n_spared` largest baskets.

    Large baskets are hash-partitioned into slices before pairing to spread the work across tasks.
    """
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    excluded = basket_items.withColumn("place", row_number().over(size_window)).filter(
        col("place") <= n_spared
    )
    left_items = basket_items.join(
        excluded, ["basket", "item"], "left_anti"
    ).withColumn("slice", pmod(F.hash("item"), ceil(col("size") / _ITEMS_PER_SLICE)))
    next_items = basket_items.selectExpr("basket", "item AS next", "n AS n_next")
    right_items = (
        left_items.select("basket", "slice").distinct().join(next_items, "basket")
    )

    # Slices are tiny before the join, so fix the partition count to stop AQE from coalescing them.
    join_keys = ["basket", "slice"]
    n_partitions = shuffle_partitions(basket_items.sparkSession)
    return (
        left_items.repartition(n_partitions, *join_keys)
        .join(
            right_items.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )
        .filter("n < n_next OR n = n_next AND item < next")
        .select("basket", "item", "next")
    )


def frequent_itemsets(
    rows: DataFrame, basket_column: str, item_column: str, min_baskets: int
) -> DataFrame:
    """Return all itemsets of two or more items found in at least `min_baskets` baskets, with exact counts.

    `rows` must be unique on (basket, item), with no nulls. The result has `items` (sorted),
    `n_baskets` and `support`, the fraction of all baskets that contain the itemset.

    A frequent pair still reaches half the threshold after `min_baskets // 2` of its rarer item's baskets are
    excluded. Candidates are therefore generated without each item's largest baskets, then counted over all
    baskets. Itemsets are extended in ascending item frequency, so the most frequent items never seed a search.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    basket_items = materialize(
        rows.select(basket_column, item_column).toDF("basket", "item"),
        "basket-contents",
    )
    frequent_items = materialize(
        _filter_candidate_items(basket_items, min_baskets), "promising-items"
    )
    n_excluded = min_baskets // 2
    pair_counts = (
        _generate_item_pairs(frequent_items, n_excluded).groupBy("item", "next").count()
    )
    pairs = pair_counts.filter(col("count") >= min_baskets - n_excluded).drop("count")

    levels = []
    prefixes = frequent_items.selectExpr("basket", "array(item) AS items", "item")
    while not levels or not levels[-1].isEmpty():
        candidates = prefixes.join(pairs, "item").selectExpr(
            "basket", "array_append(items, next) AS items", "next AS item"
        )
        matches = materialize(
            candidates.join(frequent_items, ["basket", "item"], "left_semi"),
            "itemset-baskets",
        )
        itemset_counts = matches.groupBy("items").agg(count("*").alias("n_baskets"))
        levels.append(
            materialize(
                itemset_counts.filter(col("n_baskets") >= min_baskets), "itemsets"
            )
        )
        pairs = levels[0].selectExpr("items[0] AS item", "items[1] AS next")
        prefixes = lookup_join(
            matches, levels[-1].select("items"), "items", "left_semi"
        )

    return union_all(levels).select(
        sort_array("items").alias("items"),
        "n_baskets",
        ratio("n_baskets", basket_items.agg(count_distinct("basket")).scalar()).alias(
            "support"
        ),
    )
