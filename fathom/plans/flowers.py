"""Clustering the flower measurements: scaling, elbow sweeps and species comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import cluster, features
from fathom.sources import tables

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TWO_FEATURES = ["sepal_length", "petal_length"]
THREE_FEATURES = ["sepal_length", "petal_length", "petal_width"]
ELBOW_KS = range(2, 15)
# The larger k, the more starts end in a poor optimum; all of them share their passes over the data.
ELBOW_SEEDS = tuple(range(80))
SPECIES_K = 3
RESTART_SEEDS = tuple(range(10))


def scaled_features(df: DataFrame, feats: list[str]) -> DataFrame:
    """Rows with every feature present, min-max scaled over those rows."""
    kept = cluster.drop_incomplete(df, feats)
    return features.minmax_scale(kept, feats)


def flower_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure scaled to [0, 1] over the whole table; NULL and NaN stay NULL."""
    df = tables.flowers(spark, folder)
    return features.minmax_scale(df, MEASURES).select(*MEASURES, "species")


def elbow_table(spark: SparkSession, folder: str, feats: list[str]) -> DataFrame:
    scaled = scaled_features(tables.flowers(spark, folder), feats)
    rows = cluster.elbow(scaled, feats, ELBOW_KS, ELBOW_SEEDS)
    return spark.createDataFrame(rows, "k int, inertia double")


def flower_elbow_two_features(spark: SparkSession, folder: str) -> DataFrame:
    return elbow_table(spark, folder, TWO_FEATURES)


def flower_elbow_three_features(spark: SparkSession, folder: str) -> DataFrame:
    return elbow_table(spark, folder, THREE_FEATURES)


def species_table(spark: SparkSession, folder: str, feats: list[str]) -> DataFrame:
    scaled = scaled_features(tables.flowers(spark, folder), feats)
    fit = cluster.order_centres(cluster.kmeans_fit(scaled, feats, SPECIES_K, RESTART_SEEDS),
                                key=lambda c: tuple(c))
    assigned = cluster.assign(scaled, feats, fit.centres)
    return cluster.cluster_vs_label(assigned, "cluster", "species")


def flower_cluster_species_two_features(spark: SparkSession, folder: str) -> DataFrame:
    return species_table(spark, folder, TWO_FEATURES)


def flower_cluster_species_three_features(spark: SparkSession, folder: str) -> DataFrame:
    return species_table(spark, folder, THREE_FEATURES)

