"""k-means clustering from a given initial cluster assignment, which MLlib's KMeans does not support."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    expr,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from lakewright.functions.numbers import doubles

CONVERGENCE_TOLERANCE = 1e-9


def _nearest_centroid(vector_col: str, centroids: list[list[float]]) -> Column:
    def distance_to_centroid(centroid: Column, cluster_id: Column) -> Column:
        diffs = zip_with(vector_col, centroid, lambda x, y: x - y)
        distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    return array_min(
        transform(
            array(*map(doubles, centroids)).cast("array<array<double>>"),
            distance_to_centroid,
        )
    )


def _compute_centroids(
    points: DataFrame, vector_col: str, num_dims: int, cluster: Column
) -> list[list[float]]:
    mean = expr(
        f"array({', '.join(f'avg({vector_col}[{index}])' for index in range(num_dims))})"
    )
    return [
        centroid
        for _, centroid in sorted(
            points.groupBy(cluster.alias("cluster")).agg(mean).collect()
        )
    ]


def k_means(
    points: DataFrame,
    vector_col: str,
    num_dims: int,
    k: int,
    initial_assignment: Column,
) -> DataFrame:
    """Cluster an array column of `num_dims` doubles, adding `cluster` and the `distance` to its centroid.

    Runs Lloyd's algorithm to convergence, so the result is never worse than `initial_assignment`. An empty cluster
    is reinitialized at the point farthest from all centroids. Each iteration is one aggregation over `points`, which
    should be materialized. Only the centroids are collected to the driver.
    """
    centroids = _compute_centroids(points, vector_col, num_dims, initial_assignment)
    while centroids:
        nearest = _nearest_centroid(vector_col, centroids)
        if len(centroids) < k:
            distance, farthest_point = points.agg(
                F.max(struct(nearest["distance"], vector_col))
            ).first()[0]
            if distance > CONVERGENCE_TOLERANCE:
                centroids.append(farthest_point)
                continue
        new_centroids = _compute_centroids(
            points, vector_col, num_dims, nearest["cluster"]
        )
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids = new_centroids
    return points.withColumn(
        "_nearest", _nearest_centroid(vector_col, centroids)
    ).select(*points.columns, "_nearest.*")
