"""Peer segmentation: cluster sellers with k-means on order volume, warehouse count, and return and deviation rates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.functions.aggregates import is_flag_set
from ringwatch.models.scaling import moment_aggregates, standardize_column
from ringwatch.runtime.parallel import run_in_parallel
from ringwatch.runtime.scratch import materialize

_FEATURE_EXPRS = {
    "volume": "log1p(order_count)",
    "reach": "log1p(warehouse_count)",
    "returns": "return_share",
    "deviations": "deviation_share",
}

Point = tuple[float, ...]


def segment_sellers(
    sellers: DataFrame, orders: DataFrame, k: int = 6, restarts: int = 3
) -> DataFrame:
    """Return each seller that has orders, with its four metrics and a 0-based ``segment`` ordered by ascending volume.

    The two counts are log-transformed, and all four features are standardized. Identical feature vectors are
    collapsed into one weighted point, so the k-means input is far smaller than the number of sellers. No segment
    is empty unless there are fewer than ``k`` distinct points.
    """
    order_stats = orders.groupBy(F.col("source_node_id").alias("node_id")).agg(
        F.count("*").alias("order_count"),
        F.countDistinct("target_node_id").alias("warehouse_count"),
        (F.count_if(is_flag_set("return_claimed")) / F.count("*")).alias(
            "return_share"
        ),
        (F.count_if(is_flag_set("route_deviation")) / F.count("*")).alias(
            "deviation_share"
        ),
    )
    seller_stats = order_stats.join(sellers.select("node_id").distinct(), "node_id")
    features = materialize(
        seller_stats.withColumns(
            {name: F.expr(expr) for name, expr in _FEATURE_EXPRS.items()}
        ),
        **moment_aggregates(_FEATURE_EXPRS),
    )
    scaled_df = features.rows.withColumn(
        "point",
        F.array(*[standardize_column(features, name) for name in _FEATURE_EXPRS]),
    )
    points = materialize(
        scaled_df.groupBy("point").agg(F.count("*").cast("double").alias("weight"))
    )
    if points.count <= k:
        centroids = [tuple(row.point) for row in points.rows.collect()] or [
            (0.0,) * len(_FEATURE_EXPRS)
        ]
    else:
        runs = run_in_parallel(
            sellers.sparkSession,
            *[partial(_fit_kmeans, points.rows, k, seed) for seed in range(restarts)],
        )
        centroids = _reseed_empty_clusters(points.rows, min(runs)[1], k)
    points.release()
    return scaled_df.select(
        *order_stats.columns,
        _nearest_centroid(sorted(centroids))["segment"].cast("long").alias("segment"),
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> tuple[float, list[Point]]:
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(weightCol="weight", k=k, seed=seed, maxIter=30, tol=0.01).fit(
        vectors
    )
    return model.summary.trainingCost, [
        tuple(map(float, centroid)) for centroid in model.clusterCenters()
    ]


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` from ``point`` to its nearest centroid and that centroid's ``segment``."""
    distance_exprs = [
        f"struct({' + '.join(f'pow(point[{dim}] - {value!r}D, 2)' for dim, value in enumerate(centroid))} AS distance, "
        f"{segment} AS segment)"
        for segment, centroid in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")


def _reseed_empty_clusters(
    points: DataFrame, centroids: Sequence[Point], k: int
) -> list[Point]:
    """Reseed empty clusters one at a time, each with the point farthest from its nearest centroid."""
    while True:
        centroids = sorted(centroids)
        by_segment = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.segment"
        )
        segments = by_segment.agg(
            F.max(F.struct("nearest.distance", "point")).alias("farthest")
        ).collect()
        if len(segments) == k:
            return centroids
        centroids = [
            *[centroids[row.segment] for row in segments],
            tuple(max(row.farthest for row in segments).point),
        ]
