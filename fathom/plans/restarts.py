"""Seeded k-means restarts side by side, with the kept (lowest-inertia) fit marked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import cluster
from fathom.plans import flowers, mall
from fathom.sources import tables

SEEDS = tuple(range(10))


def restart_rows(name: str, df: DataFrame, feats: Sequence[str], k: int,
                 seeds: Sequence[int] = SEEDS) -> list[tuple]:
    """(dataset, k, seed, inertia, kept) for every seeded start on the rows of ``df``."""
    points = cluster.prepared_points(df, feats, k * len(seeds))
    try:
        best, fits = cluster.fit_points(points, feats, k, seeds)
    finally:
        points.unpersist()
    return [(name, k, int(f.seed), float(f.inertia), f is best) for f in fits]


def kmeans_best_of_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten seeded starts for the mall customer segments (k=5 on scaled measures)
    and the flower species clusters (k=3 on two scaled measures)."""
    rows = restart_rows("mall_customers", mall.clustering_rows(tables.mall_customers(spark, folder)),
                        mall.SCALED, mall.K)
    rows += restart_rows("flower_measurements",
                         flowers.scaled_features(tables.flowers(spark, folder), flowers.TWO_FEATURES),
                         flowers.TWO_FEATURES, flowers.SPECIES_K)
    return spark.createDataFrame(rows, "dataset string, k int, seed int, inertia double, kept boolean")
