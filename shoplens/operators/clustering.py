"""Data-driven value segments: k-means on standardized recency and frequency.

Spark ML's k-means (k-means|| start) gives the first centers; a few Lloyd
steps written as DataFrame aggregates then run until assignments stop
changing, so every user ends nearest to its own center and every center is
its members' mean.  Only ``k`` centers ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_REFINE_STEPS = 100
# Centers closer than this (in standard deviations) count as unchanged.
CENTER_TOLERANCE = 1e-12


def _standardized(rf: DataFrame) -> DataFrame:
    stats = rf.agg(
        F.avg("recency_hours").alias("mr"),
        F.stddev_pop("recency_hours").alias("sr"),
        F.avg("frequency").alias("mf"),
        F.stddev_pop("frequency").alias("sf"),
    )

    def z(col: str, mean: str, std: str) -> Column:
        m, s = stats.select(mean).scalar(), stats.select(std).scalar()
        return F.when(s > 0, (F.col(col) - m) / s).otherwise(F.lit(0.0))

    return rf.select(
        "customer_id",
        "recency_hours",
        "frequency",
        z("recency_hours", "mr", "sr").alias("zr"),
        z("frequency", "mf", "sf").alias("zf"),
    )


def _nearest(centers: list[tuple[int, float, float]]) -> Column:
    """The id of the nearest center (squared distance; ties to the lower id)."""
    best_id = F.lit(centers[0][0])
    best_d = (F.col("zr") - centers[0][1]) ** 2 + (F.col("zf") - centers[0][2]) ** 2
    for cid, cr, cf in centers[1:]:
        d = (F.col("zr") - cr) ** 2 + (F.col("zf") - cf) ** 2
        best_id = F.when(d < best_d, F.lit(cid)).otherwise(best_id)
        best_d = F.least(d, best_d)
    return best_id


def _means(points: DataFrame, centers) -> list[tuple[int, float, float]]:
    rows = (
        points.withColumn("cluster", _nearest(centers))
        .groupBy("cluster")
        .agg(F.avg("zr").alias("zr"), F.avg("zf").alias("zf"))
        .collect()
    )
    return sorted((int(r["cluster"]), float(r["zr"]), float(r["zf"])) for r in rows)


def rf_kmeans(rf: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """One row per user: ``cluster`` and its mean raw recency and frequency.

    The standardized points are checkpointed (to ``spark.checkpoint.dir``)
    because they are scanned once per refinement step.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = _standardized(rf).checkpoint()
    if points.limit(1).count() == 0:
        return points.select(
            "customer_id",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("center_recency"),
            F.lit(None).cast("double").alias("center_frequency"),
        )
    features = VectorAssembler(inputCols=["zr", "zf"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(features)
    centers = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    for _ in range(MAX_REFINE_STEPS):
        moved = _means(points, centers)
        done = [c[0] for c in moved] == [c[0] for c in centers] and all(
            abs(a[1] - b[1]) <= CENTER_TOLERANCE and abs(a[2] - b[2]) <= CENTER_TOLERANCE
            for a, b in zip(moved, centers)
        )
        centers = moved
        if done:
            break
    else:
        raise RuntimeError(f"centers still move after {MAX_REFINE_STEPS} refinement steps")
    assigned = points.withColumn("cluster", _nearest(centers).cast("int"))
    centers_raw = assigned.groupBy("cluster").agg(
        F.avg("recency_hours").alias("center_recency"), F.avg("frequency").alias("center_frequency")
    )
    return assigned.join(F.broadcast(centers_raw), "cluster").select(
        "customer_id", "cluster", "center_recency", "center_frequency"
    )
