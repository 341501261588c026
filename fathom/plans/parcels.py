"""Jobs over the raw parcel and sale tables: inventory, cleaning, codes and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import (abs_error, county_name, inverse_log10, nan_to_null, numeric_columns,
                                      parse_date_strict, tract_code)
from fathom.operators import clean, profile, sketches
from fathom.operators.quantiles import global_quantiles
from fathom.sources import store, tables

KEY = "parcelid"
SPARSE_ROW_SHARE = 0.9


def parcel_table_info(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_info(tables.parcels(spark, folder))


def parcel_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(tables.parcels(spark, folder), exclude=[KEY])


def parcel_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_column_list(tables.parcels(spark, folder), exclude=[KEY])


def parcels_handle_missing(spark: SparkSession, folder: str) -> DataFrame:
    return clean.handle_missing(tables.parcels(spark, folder), 0.5, 0.75)


def parcels_drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_sparse_columns(tables.parcels(spark, folder), 0.5)


def parcels_drop_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_sparse_rows(tables.parcels(spark, folder), SPARSE_ROW_SHARE)


def tax_value_iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    return clean.iqr_filter(tables.parcels(spark, folder), "taxvaluedollarcnt")


def tract_code_extract(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.parcels(spark, folder)
    return df.select(KEY, "censustractandblock", tract_code(F.col("censustractandblock")).alias("tract"))


def county_name_map(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.parcels(spark, folder)
    return df.select(KEY, "fips", county_name(F.col("fips")).alias("county"))


def transaction_dates_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates as timestamps; text that is not a real 'yyyy-MM-dd' date fails the job."""
    df = tables.sales(spark, folder)
    return df.select("id", parse_date_strict(F.col("transactiondate")).alias("transactiondate"))


def error_transforms(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.sales(spark, folder)
    return df.select("id", "logerror", abs_error(F.col("logerror")).alias("abslogerror"),
                     inverse_log10(F.col("logerror")).alias("inverselogerror"))


def error_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact, interpolated first and third quartiles of log error over all sales."""
    df = tables.sales(spark, folder)
    q = global_quantiles(df, ["logerror"], [0.25, 0.75])
    return spark.createDataFrame([(q["_n"]["logerror"], q[("logerror", 0.25)], q[("logerror", 0.75)])],
                                 "n bigint, q1 double, q3 double")


def distinct_zips(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(tables.parcels(spark, folder), "regionidzip")


def joined_errors(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every sale of a known parcel (copies included) with the parcel's zip code, census tract and county."""
    places = parcels.select(KEY, nan_to_null(F.col("regionidzip")).alias("regionidzip"),
                            tract_code(F.col("censustractandblock")).alias("tract"), county_name(F.col("fips")).alias("county"))
    return sales.select("id", KEY, "logerror", "transactiondate").join(places, KEY).select(
        "id", KEY, "logerror", "transactiondate", "regionidzip", "tract", "county")


def parcel_error_join(spark: SparkSession, folder: str) -> DataFrame:
    """The sales joined to their parcels, stored by parcel on first use for all reports per segment."""
    path = store.store_path(spark, "parcel_errors", folder)
    if store.read_manifest(spark, path) is None:
        sales = tables.sales(spark, folder)
        store.write_keyed(joined_errors(sales, tables.parcels(spark, folder)), path, KEY, store.buckets_for(sales.count()))
    return store.read_keyed(spark, path)


def zip_error_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zip sale count and mean log error, beside the mean over every joined sale.

    The per-zip aggregate combines partially before its shuffle, so the zip
    holding a tenth of all parcels costs no more than any other.
    """
    return profile.group_means(parcel_error_join(spark, folder), "regionidzip", "logerror")


def approx_error_fences(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_fences(tables.sales(spark, folder), "logerror", rank_error=0.001)


def approx_distinct_tracts(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.parcels(spark, folder)
    tracts = df.select(tract_code(F.col("censustractandblock")).alias("tract"))
    return sketches.approx_distinct(tracts, "tract", relative_error=0.01).select(
        F.col("distinct").alias("tracts"), F.col("values").alias("parcels"))


def approx_parcel_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    df = tables.parcels(spark, folder)
    cols = numeric_columns(df, exclude=[KEY])
    return sketches.approx_quartiles(df, cols, rank_error=0.01)


def approx_top_zips(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.top_values(tables.parcels(spark, folder), "regionidzip", 10).select(
        "rank", "regionidzip", F.col("count").alias("approx_count"))


def approx_zip_median_error(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_group_median(parcel_error_join(spark, folder), "regionidzip", "logerror", rank_error=0.01)

