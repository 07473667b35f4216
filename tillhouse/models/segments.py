"""Segment stores by category mix, which gives fairer peer benchmarks than grouping by geography."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, map_from_entries, sort_array, struct

from tillhouse.operators.clustering import k_means
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize


def store_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the purchase count and category shares, ordered by category ID, for each store with purchases."""
    category_ids = warehouse.category.agg(
        sort_array(collect_list("category_id"))
    ).scalar()
    return (
        warehouse.lines("category_id")
        .filter("quantity > 0")
        .groupBy("store_id", "category_id")
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("n_lines"),
            map_from_entries(collect_list(struct("category_id", "count"))).alias(
                "lines_in"
            ),
        )
        .withColumn("categories", category_ids)
        .selectExpr(
            "store_id",
            "n_lines",
            "transform(categories, id -> coalesce(lines_in[id], 0) / n_lines) AS profile",
        )
    )


def store_segments(warehouse: Warehouse, n_segments: int = 4) -> DataFrame:
    """Return each store's segment and the distance from its category mix to the segment centroid."""
    profiles = materialize(store_profiles(warehouse), "store-profiles")
    return k_means(profiles, "profile", n_segments, seed_weight="n_lines").selectExpr(
        "store_id", "n_lines", "cluster AS segment", "distance"
    )
