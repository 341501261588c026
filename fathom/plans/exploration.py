"""Which listing segments carry a biased value estimate?

The exploration table is the cleaned single-family listings dated before
2018-01-01, with a county name, restricted to the train split (hash of
parcelid, seed 333), with the error magnitude and inverse log error added.
Its trimmed form keeps rows strictly inside the quartile fences of the
inverse log error.  The cleaned, dated table is stored once per input folder
and every exploration job starts from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import (abs_error, county_name, double_columns, inverse_log10,
                                      nan_to_null, parse_date_strict, tract_code, whole_number_text)
from fathom.operators import clean, cluster, distributions, features, profile, regression, stats
from fathom.plans import listings
from fathom.sources import store

CUTOFF = _dt.datetime(2018, 1, 1)

# The seventeen columns of the correlation matrix, in order.
CORRELATION_COLUMNS = [
    "bathrooms", "bedrooms", "calculatedbathnbr", "calculatedfinishedsquarefeet", "finishedsquarefeet12",
    "fips", "latitude", "longitude", "lotsize", "regionidzip", "yearbuilt", "structuretaxvaluedollarcnt",
    "tax_value", "landtaxvaluedollarcnt", "censustractandblock", "inverselogerror", "abslogerror",
]

MODEL_FEATURES = ["bathrooms", "bedrooms", "calculatedfinishedsquarefeet", "lotsize", "yearbuilt", "tax_value"]
PLACE_AND_VALUE = ["latitude", "longitude", "tax_value"]
CLUSTERS, RESTART_SEEDS = 5, tuple(range(20))

COUNTIES_FOR_LEVENE = ["Ventura", "Orange"]
BEDROOM_GROUPS = [float(b) for b in range(1, 10)]


def col_or_null(df: DataFrame, name: str, dtype: str = "double") -> Column:
    """The column, or NULL when cleaning dropped it."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def dated(df: DataFrame) -> DataFrame:
    """Rows sold before 2018-01-01; the date text is parsed strictly (bad text fails the job)."""
    return df.filter(parse_date_strict(F.col("transactiondate")) < F.lit(CUTOFF))


def with_county(df: DataFrame) -> DataFrame:
    return df.withColumn("county", county_name(col_or_null(df, "fips")))


def with_error_transforms(df: DataFrame) -> DataFrame:
    return df.withColumns({"abslogerror": abs_error(F.col("logerror")),
                           "inverselogerror": inverse_log10(F.col("logerror"))})


def exploration_base(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Cleaned single-family listings dated before 2018, with county; stored anew for each extract."""
    listings.acquire_latest_listings(spark, folder, store_dir)
    stamp = store.completed_at(spark, listings.extract_path(spark, folder, store_dir))
    path = store.store_path(spark, f"exploration_base_{listings.EXTRACT_VERSION}", folder, stamp, store_dir=store_dir)

    def build() -> DataFrame:
        return with_county(dated(listings.wrangle(listings.acquire_latest_listings(spark, folder, store_dir))))
    return store.cached_parquet(spark, path, build)


def train_before_trim(base: DataFrame) -> DataFrame:
    split = features.train_validate_test(base, "parcelid")
    return with_error_transforms(split.filter(F.col("split") == "train").drop("split"))


def explore_train(base: DataFrame) -> DataFrame:
    return clean.iqr_filter(train_before_trim(base), "inverselogerror")


def explore_train_listings(spark: SparkSession, folder: str) -> DataFrame:
    return explore_train(exploration_base(spark, folder))


def _train_raw(spark: SparkSession, folder: str) -> DataFrame:
    return train_before_trim(exploration_base(spark, folder))


def with_zip(df: DataFrame) -> DataFrame:
    """Rows whose zip code is known; none if cleaning dropped the column."""
    return df.where(nan_to_null(col_or_null(df, "regionidzip")).isNotNull())


def logerror_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.histogram(exploration_base(spark, folder), "logerror")


def inverse_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten bins of the inverse log error of the trimmed train rows."""
    return distributions.histogram(explore_train_listings(spark, folder), "inverselogerror")


def inverse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The inverse log error of the train rows before and after its outliers are trimmed."""
    before = train_before_trim(exploration_base(spark, folder))
    stages = [profile.column_profile(rows.select("inverselogerror")).select(
        F.lit(stage).alias("stage"), F.col("non_null").alias("count"), "mean", "std", "min", "q1", "median", "q3", "max")
        for stage, rows in (("before", before), ("after", clean.iqr_filter(before, "inverselogerror")))]
    return stages[0].union(stages[1])


def listing_column_histograms(spark: SparkSession, folder: str) -> DataFrame:
    base = exploration_base(spark, folder)
    return distributions.column_histograms(base, double_columns(base))


def value_error_scatter_by_county(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_raw(spark, folder).filter(F.col("county").isNotNull())
    return distributions.binned_scatter(train, "tax_value", "logerror", facet="county").select(
        "county", "x_bin", "y_bin", F.col("count").cast("long"))


def location_value_scatter(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_raw(spark, folder)
    return distributions.binned_scatter(train, "latitude", "longitude", hue="tax_value").select(
        "x_bin", "y_bin", F.col("count").cast("long"), "mean_tax_value")


def county_error_levene(spark: SparkSession, folder: str) -> DataFrame:
    train = _train_raw(spark, folder)
    return stats.levene(train, "county", "logerror", groups=COUNTIES_FOR_LEVENE)


def county_error_anova(spark: SparkSession, folder: str) -> DataFrame:
    return stats.anova_oneway(explore_train_listings(spark, folder), "county", "inverselogerror")


def bedroom_error_anova(spark: SparkSession, folder: str) -> DataFrame:
    t = explore_train_listings(spark, folder)
    t = with_zip(t)
    t = t.withColumn("_bedrooms", col_or_null(t, "bedrooms"))
    return stats.anova_oneway(t, "_bedrooms", "logerror", groups=BEDROOM_GROUPS)


def error_value_spearman(spark: SparkSession, folder: str) -> DataFrame:
    return stats.spearman(_train_raw(spark, folder), "logerror", "tax_value")


def listing_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(explore_train_listings(spark, folder), CORRELATION_COLUMNS)


def zip_error_bias(spark: SparkSession, folder: str) -> DataFrame:
    """One-sided t-test of each zip code's mean log error against the overall mean."""
    t = explore_train_listings(spark, folder)
    t = with_zip(t)
    return stats.group_ttest(t, whole_number_text(col_or_null(t, "regionidzip")), "logerror", alternative="greater")


def zip_error_bias_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the zip codes flagged on the train rows are still biased on the validation rows.

    The fences of the inverse log error come from the train rows alone.
    """
    flagged = zip_error_bias(spark, folder).where("reject").select("segment")
    base = with_error_transforms(features.train_validate_test(exploration_base(spark, folder), "parcelid"))
    fences = clean.iqr_fences(base.where("split = 'train'"), "inverselogerror")
    used = with_zip(base.where("split = 'validate'").where(clean.inside_fences(base, "inverselogerror", *fences)))
    # The mean is of all rows, so the test runs on every segment before the flagged ones are picked.
    tested = stats.group_ttest(used, whole_number_text(col_or_null(used, "regionidzip")), "logerror")
    overall = used.agg(F.avg("logerror")).first()[0]
    return flagged.join(tested.drop("overall_mean"), "segment", "left").select(
        "segment", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", F.lit(overall).cast("double").alias("overall_mean"),
        "t", "p_value", F.coalesce("reject", F.lit(False)).alias("confirmed"))


def tract_error_bias(spark: SparkSession, folder: str) -> DataFrame:
    """One-sided t-test of each census tract's mean log error against the overall mean."""
    t = explore_train_listings(spark, folder)
    block = col_or_null(t, "censustractandblock")
    t = with_zip(t).where(nan_to_null(block).isNotNull())
    return stats.group_ttest(t, tract_code(block), "logerror", alternative="greater")


def county_error_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.box_stats(_train_raw(spark, folder), F.col("county"), "logerror")


def bedroom_error_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = explore_train_listings(spark, folder)
    t = with_zip(t)
    return distributions.box_stats(t, whole_number_text(col_or_null(t, "bedrooms")), "logerror")


def abs_error_scatter_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Binned scatter of the error magnitude against each of the seventeen listing columns."""
    return distributions.column_scatters(with_zip(explore_train_listings(spark, folder)), CORRELATION_COLUMNS, "abslogerror")


def logerror_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a linear model of the log error does than its mean, on each split."""
    rows = features.train_validate_test(exploration_base(spark, folder), "parcelid")
    return regression.model_errors(rows, "split", "logerror", [c for c in MODEL_FEATURES if c in rows.columns], F.col("split") == "train")


def listing_cluster_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the train listings by place and assessed value, with the mean log error of each."""
    rows = regression.finite_rows(_train_raw(spark, folder), PLACE_AND_VALUE).select(*PLACE_AND_VALUE, "logerror")
    ranges = features.minmax_fit(rows, PLACE_AND_VALUE)
    scaled = features.minmax_apply(rows, ranges)
    fit = cluster.order_centres(cluster.kmeans_fit(scaled, PLACE_AND_VALUE, CLUSTERS, RESTART_SEEDS), key=lambda c: (c[0], c[1]))
    centres = [[low + x * (high - low) for x, (low, high) in zip(c, ranges.values(), strict=True)] for c in fit.centres]
    named = spark.createDataFrame([(k, *c) for k, c in enumerate(centres)], "cluster int, latitude double, longitude double, tax_value double")
    errors = (cluster.assign(scaled, PLACE_AND_VALUE, fit.centres).groupBy("cluster")
              .agg(F.count("*").alias("size"), F.avg("logerror").alias("mean_logerror")))
    return named.join(errors, "cluster").select("cluster", *PLACE_AND_VALUE, "size", "mean_logerror")
