"""Loading sale records with a declared schema, checking them and quarantining failures.

Every record is kept and labelled: ``reason`` is the first failed check, in
order null_field, bad_date, bad_error, unknown_parcel, and ``valid`` is true
exactly when no check failed.  Failing records are also written, with their
reason, to a quarantine table.  The parcel check is a left join against the
parcel keys (unique), so it never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.columns import try_parse_date

SALE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("parcelid", T.LongType(), True),
    T.StructField("logerror", T.DoubleType(), True),
    T.StructField("transactiondate", T.StringType(), True),
])


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Sale records read with the declared schema (a mismatched file fails the read)."""
    return spark.read.schema(SALE_SCHEMA).parquet(path)


def check_sales(sales: DataFrame, parcel_keys: DataFrame, key: str = "parcelid") -> DataFrame:
    """Label each record: id, parcelid, logerror, transactiondate (DATE), valid, reason."""
    known = parcel_keys.select(F.col(key).alias("_k")).withColumn("_known", F.lit(True))
    joined = sales.join(known, sales[key] == known["_k"], "left")
    date = try_parse_date(F.col("transactiondate"))
    err = F.col("logerror")
    reason = (F.when(F.col("id").isNull() | F.col(key).isNull() | err.isNull() | F.col("transactiondate").isNull(),
                     F.lit("null_field"))
              .when(date.isNull(), F.lit("bad_date"))
              .when(F.isnan(err) | (F.abs(err) == F.lit(float("inf"))), F.lit("bad_error"))
              .when(F.col("_known").isNull(), F.lit("unknown_parcel")))
    return joined.select("id", key, "logerror", date.alias("transactiondate"),
                         reason.isNull().alias("valid"), reason.alias("reason"))


def load_checked_sales(spark: SparkSession, sales_path: str, parcels_path: str, quarantine_path: str) -> DataFrame:
    """Checked sale records; the failing ones are written to ``quarantine_path`` first."""
    checked = check_sales(read_sales(spark, sales_path), spark.read.parquet(parcels_path).select("parcelid"))
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    return checked
