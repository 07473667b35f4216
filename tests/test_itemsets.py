import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tillhouse.operators import itemsets
from tillhouse.operators.itemsets import frequent_itemsets


def brute_force_itemsets(baskets: list[set], min_count: int) -> dict[tuple, int]:
    def support_count(items: tuple) -> int:
        return sum(basket.issuperset(items) for basket in baskets)

    frequent_items = sorted(
        item for item in set().union(*baskets) if support_count((item,)) >= min_count
    )
    itemset_counts, level = {}, [(item,) for item in frequent_items]
    while level:
        candidates = [
            (*items, item)
            for items in level
            for item in frequent_items
            if item > items[-1]
        ]
        level = [items for items in candidates if support_count(items) >= min_count]
        itemset_counts.update({items: support_count(items) for items in level})
    return itemset_counts


def collect_frequent_itemsets(
    frame, baskets: list[set], min_count: int
) -> dict[tuple, int]:
    df = frame(
        "sale int, product int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    rows = frequent_itemsets(df, "sale", "product", min_count).collect()
    assert all(row.support == row.n_baskets / len(baskets) for row in rows)
    assert len({tuple(row["items"]) for row in rows}) == len(rows)
    return {tuple(row["items"]): row.n_baskets for row in rows}


@pytest.mark.parametrize("items_per_slice", [2, 100])
def test_frequent_itemsets_match_brute_force(frame, monkeypatch, items_per_slice):
    monkeypatch.setattr(itemsets, "_ITEMS_PER_SLICE", items_per_slice)
    rng = random.Random(2)
    baskets = [set(rng.sample(range(11), rng.randint(1, 7))) for _ in range(90)]
    expected = brute_force_itemsets(baskets, 6)
    assert max(map(len, expected)) >= 4
    assert collect_frequent_itemsets(frame, baskets, 6) == expected


def test_large_baskets_count_toward_support_without_expansion(frame):
    large_baskets = [set(range(30_000))] * 2
    single_item_baskets = [{item} for item in range(30_000)]
    actual = collect_frequent_itemsets(
        frame, [*large_baskets, *single_item_baskets, {1, 2, 3}, {1, 2, -1}], 3
    )
    assert actual == {(1, 2): 4, (1, 3): 3, (2, 3): 3, (1, 2, 3): 3}


def test_large_basket_of_frequent_items_skips_pair_generation(frame):
    pairs = [{item, item + 1} for item in range(0, 30_000, 2)]
    assert collect_frequent_itemsets(frame, [set(range(30_000)), *pairs], 2) == {
        tuple(sorted(pair)): 2 for pair in pairs
    }


def test_pair_generation_splits_large_baskets_across_partitions(spark):
    items_df = spark.range(80_000).selectExpr(
        "id div 2000 AS basket", "id % 2000 AS item", "40 AS n", "2000 AS size"
    )
    counts_df = (
        itemsets._generate_item_pairs(items_df, n_spared=10)
        .groupBy("basket", spark_partition_id())
        .count()
    )
    max_pairs, total_pairs = counts_df.agg(F.max("count"), F.sum("count")).first()
    pairs_per_basket = 2000 * 1999 // 2
    assert total_pairs == 30 * pairs_per_basket and max_pairs < 0.7 * pairs_per_basket


@pytest.mark.parametrize("baskets", [[], [{1}, {1}], [{1, 2}]])
def test_returns_empty_when_no_itemset_is_frequent(frame, baskets):
    assert collect_frequent_itemsets(frame, baskets, 2) == {}
