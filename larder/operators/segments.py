"""Cluster products into nutrition segments using k-means."""

import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    get,
    struct,
    transform,
    zip_with,
)

from larder.functions.arrays import array_literal, l2_norm
from larder.operators.numeric import Scaler
from larder.scale.workspace import repartition_deterministically

# The nutrients used as clustering features, and the maximum plausible amount of each per 100 g.
MAX_PLAUSIBLE_AMOUNTS = {
    "energy_100g": 4_000,
    "fat_100g": 100,
    "carbohydrates_100g": 100,
    "sugars_100g": 100,
    "proteins_100g": 100,
    "salt_100g": 100,
}
# Clustering has converged once at most this fraction of products is closer to another segment's mean.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100

Point = list[float]


def nutrition_segments(
    products: DataFrame, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Return each product's ``segment`` and its ``distance`` from the segment mean, in z-score space.

    Products with missing or implausible amounts are dropped. No segment is empty given enough distinct points.
    """
    in_range = [
        col(name).between(0, max_amount)
        for name, max_amount in MAX_PLAUSIBLE_AMOUNTS.items()
    ]
    valid_products = repartition_deterministically(
        products.filter(reduce(operator.and_, in_range)).select(
            "code", *MAX_PLAUSIBLE_AMOUNTS
        )
    )
    amounts = {name: col(name) for name in MAX_PLAUSIBLE_AMOUNTS}
    z_scores = Scaler.fit(valid_products, amounts).z_scores(amounts)
    points = valid_products.select("code", array(*z_scores.values()).alias("point"))

    centers, means = [], []
    if not points.isEmpty():
        features = points.select(array_to_vector(col("point")).alias("features"))
        model = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01
        ).fit(features)
        centers, means = _refine_centers(
            points,
            sorted(center.tolist() for center in model.clusterCenters()),
            num_segments,
        )
    return points.withColumn("segment", _nearest_segment(centers)).select(
        "code",
        "segment",
        _distance(get(_points_literal(means), "segment")).alias("distance"),
    )


def _points_literal(points: list[Point]) -> Column:
    return array_literal(points, "array<double>")


def _distance(center: Column) -> Column:
    return l2_norm(zip_with("point", center, lambda x, y: x - y))


def _nearest_segment(centers: list[Point]) -> Column:
    distances = transform(
        _points_literal(centers),
        lambda center, index: struct(_distance(center), index.alias("segment")),
    )
    return array_min(distances)["segment"]


def _summarize_segments(points: DataFrame, centers: list[Point]) -> list[Row]:
    """Collect the size, mean and lexicographic min and max points of each non-empty segment."""
    mean = array(
        *(avg(get("point", axis)) for axis in range(len(MAX_PLAUSIBLE_AMOUNTS)))
    )
    segments = points.groupBy(_nearest_segment(centers).alias("segment")).agg(
        count("*").alias("size"),
        mean.alias("mean"),
        F.min("point").alias("low"),
        F.max("point").alias("high"),
    )
    return sorted(segments.collect())


def _refine_centers(
    points: DataFrame, centers: list[Point], num_segments: int
) -> tuple[list[Point], list[Point]]:
    """Iterate until assignments converge, splitting segments if there are too few. Return the centers and means.

    MLlib tests convergence on center movement and may return too few centers if many points are duplicates.
    """
    for _ in range(_MAX_ITERATIONS):
        segments = _summarize_segments(points, centers)
        means = [segment.mean for segment in segments]
        splittable = [segment for segment in segments if segment.low != segment.high]
        if len(segments) < num_segments and splittable:
            largest = max(splittable, key=lambda segment: segment.size)
            centers = [
                *(segment.mean for segment in segments if segment is not largest),
                largest.low,
                largest.high,
            ]
            continue
        if len(segments) == len(centers):
            reassigned_count = points.filter(
                _nearest_segment(centers) != _nearest_segment(means)
            ).count()
            if reassigned_count <= _CONVERGENCE_TOLERANCE * sum(
                segment.size for segment in segments
            ):
                return centers, means
        centers = means
    raise RuntimeError(f"the segments did not settle in {_MAX_ITERATIONS} steps")
