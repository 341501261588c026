"""Mall customers: trimmed, encoded, split and scaled features, and customer clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import clean, cluster, distributions, features, profile, relational
from fathom.sources import tables

KEY = "customer_id"
MEASURES = ["age", "annual_income", "spending_score"]
CATEGORY = "gender"
K = 5
RESTART_SEEDS = tuple(range(10))

# Five fixed centres in scaled (age, annual_income, spending_score) units.
FIXED_CENTRES = [
    [0.5, 0.1, 0.15],
    [0.2, 0.1, 0.85],
    [0.4, 0.4, 0.5],
    [0.4, 0.75, 0.2],
    [0.3, 0.75, 0.85],
]


def trimmed(df: DataFrame) -> DataFrame:
    """Sequential fences over the numeric columns (less the key), in table order."""
    cols = [f.name for f in df.schema.fields if f.name != KEY and f.name in MEASURES]
    return clean.iqr_filter_sequential(df, cols)


def encoded_split(df: DataFrame) -> DataFrame:
    """Trim, encode gender (first level dropped), add the split column."""
    enc = features.dummy_encode(trimmed(df), CATEGORY)
    return features.train_validate_test(enc, KEY)


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, "split")]


def prepare_features(df: DataFrame) -> tuple[DataFrame, dict[str, tuple]]:
    """Scaled features of all splits, with the ranges learned on train only."""
    enc = encoded_split(df)
    cols = feature_columns(enc)
    params = features.minmax_fit(enc.filter(F.col("split") == "train"), cols)
    scaled = features.minmax_apply(enc, params)
    return scaled.select(KEY, "split", *[F.col(c).cast("double").alias(c) for c in cols]), params


def prepare_mall_features(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_features(tables.mall_customers(spark, folder))[0]


def mall_scaler_parameters(spark: SparkSession, folder: str) -> DataFrame:
    enc = encoded_split(tables.mall_customers(spark, folder))
    params = features.minmax_fit(enc.filter(F.col("split") == "train"), feature_columns(enc))
    return features.scaler_table(enc, params)


def mall_sequential_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return trimmed(tables.mall_customers(spark, folder))


def mall_outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.iqr_outlier_rows(tables.mall_customers(spark, folder), KEY, MEASURES)


def split_mall_customers(spark: SparkSession, folder: str) -> DataFrame:
    return features.train_validate_test(tables.mall_customers(spark, folder), KEY).select(KEY, "split")


def gender_dummies(spark: SparkSession, folder: str) -> DataFrame:
    return features.dummy_encode(tables.mall_customers(spark, folder), CATEGORY)


def clustering_rows(df: DataFrame) -> DataFrame:
    """Customers with all three measures, plus their scaled copies (s_ prefix)."""
    kept = cluster.drop_incomplete(df, MEASURES)
    params = features.minmax_fit(kept, MEASURES)
    out = kept
    for c, (mn, mx) in params.items():
        scale = (mx - mn) if mx != mn else 1.0
        out = out.withColumn(f"s_{c}", (F.col(c).cast("double") - F.lit(float(mn))) / F.lit(float(scale)))
    return out


SCALED = [f"s_{c}" for c in MEASURES]


def income_then_score(centre):
    return (centre[1], centre[2])


def fitted(df: DataFrame, seeds=RESTART_SEEDS) -> tuple[DataFrame, cluster.KMeansFit]:
    rows = clustering_rows(df)
    fit = cluster.order_centres(cluster.kmeans_fit(rows, SCALED, K, seeds), key=income_then_score)
    return rows, fit


def mall_kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    rows, fit = fitted(tables.mall_customers(spark, folder))
    data = [(i, *c, s) for i, (c, s) in enumerate(zip(fit.centres, fit.sizes))]
    return spark.createDataFrame(
        data, "cluster int, age double, annual_income double, spending_score double, size bigint")


def mall_kmeans_assign_fixed(spark: SparkSession, folder: str) -> DataFrame:
    rows = clustering_rows(tables.mall_customers(spark, folder))
    out = cluster.assign(rows, SCALED, FIXED_CENTRES, "cluster", "distance2")
    return out.select(KEY, "cluster", "distance2")


def mall_cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    rows, fit = fitted(tables.mall_customers(spark, folder))
    assigned = cluster.assign(rows, SCALED, fit.centres)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("age").alias("mean_age"), F.avg("annual_income").alias("mean_annual_income"),
        F.avg("spending_score").alias("mean_spending_score"),
        F.try_divide(F.count_if(F.col(CATEGORY) == "Female").cast("double"),
                     F.count(CATEGORY).cast("double")).alias("female_share"))


def clustered_both_ways(df: DataFrame) -> DataFrame:
    """Customers with their cluster among five on raw measures, and among five on scaled ones.

    Both are numbered by ascending income, then spending score, of the centre.
    """
    rows = clustering_rows(df)
    out = rows.withColumns({f"r_{c}": F.col(c).cast("double") for c in MEASURES})
    for columns, name in (([f"r_{c}" for c in MEASURES], "raw_cluster"), (SCALED, "scaled_cluster")):
        fit = cluster.order_centres(cluster.kmeans_fit(out, columns, K, RESTART_SEEDS), key=income_then_score)
        out = cluster.assign(out, columns, fit.centres, name)
    return out


def mall_kmeans_scaling_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Five clusters on raw and on scaled measures, cross-tabulated.

    Matching segments line up on the diagonal when scaling does not change the
    grouping.
    """
    return cluster.crosstab(clustered_both_ways(tables.mall_customers(spark, folder)), "raw_cluster", "scaled_cluster")


def mall_cluster_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Binned scatter of income against spending score by cluster, for clusters on raw and on scaled measures."""
    rows = clustered_both_ways(tables.mall_customers(spark, folder))
    raw, scaled = (distributions.binned_scatter(rows.withColumnRenamed(f"{name}_cluster", "cluster"), "annual_income", "spending_score", facet="cluster")
                   .select(F.lit(name).alias("scaling"), "cluster", "x_bin", "y_bin", "count") for name in ("raw", "scaled"))
    return raw.union(scaled)


def mall_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the customer table; prints its first three rows and the missing cells per row."""
    customers = tables.mall_customers(spark, folder)
    relational.head(customers, ["customer_id"], 3).show()
    measures = customers.drop("customer_id")
    profile.nulls_by_row(measures).show()
    return profile.column_profile(measures)
