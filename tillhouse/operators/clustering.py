"""Deterministic k-means whose result depends only on the data, not on a random seed or partitioning.

MLlib's KMeans samples its initial centroids per partition, so even with a fixed seed the same data
can produce different clusters when the number of files or executors changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
    sqrt,
)

Centroid = list[float]


def squared_distances(features: str, centroids: list[Centroid]) -> Column:
    """Return an array of the row's squared Euclidean distances to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    return expr(
        f"""transform(array({centroids_sql}), centre -> aggregate(
            zip_with({features}, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x))"""
    )


def nearest_centroid(features: str, centroids: list[Centroid]) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = squared_distances(features, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _seed_centroids(
    points: DataFrame, features: str, weight: str, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Extend `centroids` to at most `k` entries using weighted farthest-point initialization."""
    while len(centroids) < k:
        min_sq_distance = (
            array_min(squared_distances(features, centroids)) if centroids else lit(1.0)
        )
        candidate = (
            points.filter(min_sq_distance > 0)
            .orderBy(desc(min_sq_distance * col(weight)), features)
            .first()
        )
        if candidate is None:
            break
        centroids = [*centroids, candidate[features]]
    return centroids


def _compute_centroids(
    points: DataFrame, features: str, centroids: list[Centroid]
) -> list[Centroid]:
    """Compute the mean of each non-empty cluster. Decimal sums make the result independent of row order."""
    axis_means = (
        points.select(nearest_centroid(features, centroids).alias("cluster"), features)
        .select("cluster", posexplode(features).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(expr("double(avg(CAST(value AS DECIMAL(28, 18)))) AS mean"))
        .collect()
    )
    means: dict[int, Centroid] = {}
    for cluster, _, mean in sorted(axis_means):
        means.setdefault(cluster, []).append(mean)
    return list(means.values())


def k_means(
    points: DataFrame,
    features: str,
    k: int,
    seed_weight: str,
    max_iterations: int = 100,
) -> DataFrame:
    """Add each point's zero-based `cluster` and its `distance` to that cluster's unweighted mean.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer. `seed_weight`
    biases initialization toward well-supported points and away from noisy outliers. Each iteration
    runs one aggregation over `points`, which should be materialized; only the centroids are collected.
    Raises RuntimeError if the clusters have not converged after `max_iterations`.
    """
    centroids = _seed_centroids(points, features, seed_weight, [], k)
    if not centroids:
        return points.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    means = _compute_centroids(points, features, centroids)
    iterations = 1
    while means != centroids:
        if iterations >= max_iterations:
            raise RuntimeError(
                f"k-means has not converged after {max_iterations} iterations"
            )
        centroids = _seed_centroids(
            points, features, seed_weight, means, len(centroids)
        )
        means = _compute_centroids(points, features, centroids)
        iterations += 1
    return points.withColumn(
        "cluster", nearest_centroid(features, centroids)
    ).withColumn("distance", sqrt(get(squared_distances(features, means), "cluster")))
