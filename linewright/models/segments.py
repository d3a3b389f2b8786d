"""Customer segmentation by recency, order count, spend and discount usage."""

import math
from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.sampling import DEFAULT_SEED
from linewright.operators import measures
from linewright.sources.scratch import pin

_POINTS_PER_TASK = 50_000
_MAX_ITERATIONS = 60
_TOLERANCE = 0.01


def cluster_customers(
    lines: DataFrame, k: int = 5, restarts: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's features and `cluster_no` from the best of several k-means runs.

    Clusters are numbered from 1, from the most to the least recently active.
    """
    customers = _build_customer_features(lines)
    scaled = customers.withColumn("point", _standardise_features(customers))
    centroids = _fit_centroids(scaled.groupBy("point").count(), k, restarts, seed)
    return scaled.select(
        *customers.columns, _nearest_centroid(sorted(centroids)).alias("cluster_no")
    )


def _build_customer_features(lines: DataFrame) -> DataFrame:
    customers = pin(
        lines.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            measures.orders(),
            F.sum("sales").alias("total_sales"),
            (F.sum("discount").cast("double") / F.count("*")).alias("avg_discount"),
        )
    )
    as_of_date = customers.agg(F.max("last_order")).scalar()
    return customers.select(
        "customer_id",
        datediff(as_of_date, "last_order").alias("recency_days"),
        "orders",
        "total_sales",
        "avg_discount",
    )


def _standardise_features(customers: DataFrame) -> Column:
    """Scale features to mean 0 and variance 1. Rounding removes floating-point summation noise."""
    log_columns = ("recency_days", "orders", "total_sales")
    features = [log1p(greatest(col(name), lit(0))) for name in log_columns]
    features.append(F.round("avg_discount", 12))
    moments = customers.agg(
        *(struct(F.round(avg(x), 9), F.round(stddev_pop(x), 9)) for x in features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, moments, strict=True)
        )
    )


def _fit_centroids(
    points: DataFrame, k: int, restarts: int, seed: int
) -> list[list[float]]:
    """Fit centroids to distinct points weighted by `count`, ensuring no cluster is empty."""
    points = pin(points)
    num_points = points.count()
    if num_points <= k:
        return [row.point for row in points.collect()]
    # k-means samples initial centroids per partition, so partitioning must depend only on the data.
    train_df = (
        points.repartition(math.ceil(num_points / _POINTS_PER_TASK), "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "count")
    )
    runs = [
        KMeans(
            k=k,
            seed=seed + run,
            weightCol="count",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        for run in range(restarts)
    ]
    models = run_concurrently(
        points.sparkSession, [partial(run.fit, train_df) for run in runs]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    if sum(size > 0 for size in best_model.summary.clusterSizes) == k:
        return centroids
    return reseed_empty_clusters(points, centroids, k)


def reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Continue k-means, reseeding a centroid at the farthest point whenever a cluster is empty.

    `points` must contain at least `k` distinct values of `point`, each with a `count`.
    """
    weight = col("count")
    coords = (col("point")[axis] for axis in range(len(centroids[0])))
    mean = array(
        *(F.round(F.sum(coord * weight) / F.sum(weight), 12) for coord in coords)
    )
    for iteration in count():
        farthest = F.max(struct(array_min(_squared_distances(centroids)), "point"))
        cluster_stats = (
            points.groupBy(_nearest_centroid(centroids)).agg(mean, farthest).collect()
        )
        _, means, farthest_points = zip(*sorted(cluster_stats), strict=True)
        if len(means) < k:
            centroids = [*means, max(farthest_points).point]
        elif (
            iteration >= _MAX_ITERATIONS
            or max(map(math.dist, centroids, means)) <= _TOLERANCE
        ):
            return centroids
        else:
            centroids = list(means)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    return array(*map(squared_distance, centroids)).cast("array<double>")
