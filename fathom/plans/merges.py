"""Keeping a stored latest-listing table current as new sales arrive.

The stored table is keyed and hash-bucketed on parcelid, and also keeps the
winning sale's id (``sale_id``) so ties on the date text resolve by id exactly
as in the full extract.  A merge turns the new batch into listing rows (latest
sale per parcel within the batch, joined to its parcel and type labels) and
upserts them: only buckets the batch touches are rewritten, a parcel's row is
replaced only when the new sale wins, and parcels first seen are inserted.
Which sales win is told from the ids and dates alone, so only those meet the
parcels. Merging the same batch again finds none and leaves the table as it is.

The refresh re-runs the single-family cleaning over the merged table and
stores the cleaned rows and the rows trimmed as bathroom-count outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import clean, relational
from fathom.plans import listings
from fathom.sources import store

SALE_ID = "sale_id"
WIN_ORDER = ["transactiondate", SALE_ID]


def listing_rows(parcels: DataFrame, sales: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Latest-listing rows for a batch of sales, with the winning sale's id."""
    latest = listings.latest_sales(sales).withColumnRenamed("id", SALE_ID)
    joined = relational.inner_join_using(parcels, latest, "parcelid")
    joined = relational.left_lookup_joins(joined, lookups)
    return relational.project_rename(joined, listings.LISTING_COLUMNS + [SALE_ID], listings.LISTING_RENAMES)


def newer_sales(sales: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest sale of each parcel that isn't stored, or is stored with an earlier sale."""
    latest = listings.latest_sales(sales)
    held = stored.select("parcelid", F.struct("transactiondate", F.col(SALE_ID).alias("id")).alias("_held"))
    newer = F.col("_held").isNull() | (F.struct("transactiondate", "id") > F.col("_held"))
    return latest.join(held, "parcelid", "left").filter(newer).select(*latest.columns)


def _winner(df: DataFrame) -> DataFrame:
    return relational.latest_per_key(df, "parcelid", WIN_ORDER)


def store_listings(spark: SparkSession, path: str, parcels: DataFrame, sales: DataFrame,
                   lookups: list[tuple[DataFrame, str]], buckets: int | None = None) -> None:
    """Write the keyed latest-listing table for ``sales`` at ``path`` (replacing it)."""
    buckets = buckets or store.buckets_for(sales.count())
    store.write_keyed(listing_rows(parcels, sales, lookups), path, "parcelid", buckets)


def merge_sales(spark: SparkSession, path: str, parcels: DataFrame, new_sales: DataFrame,
                lookups: list[tuple[DataFrame, str]], buckets: int | None = None) -> None:
    """Upsert ``new_sales`` into the keyed latest-listing table at ``path``."""
    if store.read_manifest(spark, path) is not None:
        new_sales = newer_sales(new_sales, store.read_keyed(spark, path))
    store.upsert(spark, path, listing_rows(parcels, new_sales, lookups), "parcelid", buckets, resolve=_winner)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The stored latest-listing table in the extract's 58 columns."""
    return store.read_keyed(spark, path).select(*listings.LISTING_COLUMNS)


def refresh_single_family(spark: SparkSession, listings_path: str, cleaned_path: str,
                          prop_required_column: float = 0.5, prop_required_row: float = 0.75,
                          outlier_columns: tuple[str, ...] = ("bathrooms",)) -> DataFrame:
    """Re-clean the merged listings; store and return kept and trimmed rows.

    The result has the cleaned columns plus ``status`` ('kept' or 'trimmed'):
    single-family rows that survive the missing-value handling, labelled by
    whether they also pass the outlier fences.
    """
    seg = listings.single_family(read_listings(spark, listings_path))
    complete = clean.handle_missing(seg, prop_required_column, prop_required_row)
    inside = clean.inside_sequential_fences(complete, list(outlier_columns))
    out = complete.withColumn("status", F.when(inside, "kept").otherwise("trimmed"))
    out.write.mode("overwrite").partitionBy("status").parquet(cleaned_path)
    return spark.read.parquet(cleaned_path).select(*complete.columns, "status")
