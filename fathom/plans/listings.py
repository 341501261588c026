"""The latest-listing extract of the property data and its single-family cleaning.

acquire:  parcels JOIN sales USING (parcelid), LEFT JOIN seven type lookups,
          58 columns with five renames, then the latest sale per parcel.
segment:  single-family land use, unit count not 0/2/3, bedrooms not 0
          (NULLs kept in both negated tests).
wrangle:  segment, drop sparse columns then sparse rows, trim bathroom outliers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.operators import clean, features, profile, relational
from fathom.sources import store, tables

LOG = logging.getLogger(__name__)

# Output columns of the listing extract, in order.
LISTING_COLUMNS = [
    "parcelid", "basementsqft", "bathrooms", "bedrooms", "calculatedbathnbr",
    "finishedfloor1squarefeet", "calculatedfinishedsquarefeet", "finishedsquarefeet12",
    "finishedsquarefeet13", "finishedsquarefeet15", "finishedsquarefeet50", "finishedsquarefeet6",
    "fips", "fireplacecnt", "fullbathcnt", "garagecarcnt", "garagesqft", "hashottuborspa",
    "latitude", "longitude", "lotsize", "poolcnt", "poolsizesum", "pooltypeid10", "pooltypeid2",
    "pooltypeid7", "propertycountylandusecode", "propertyzoningdesc", "rawcensustractandblock",
    "regionidcity", "regionidcounty", "regionidneighborhood", "regionidzip", "roomcnt",
    "threequarterbathnbr", "unitcnt", "yardbuildingsqft17", "yardbuildingsqft26", "yearbuilt",
    "numberofstories", "fireplaceflag", "structuretaxvaluedollarcnt", "tax_value",
    "assessmentyear", "landtaxvaluedollarcnt", "taxamount", "taxdelinquencyflag",
    "taxdelinquencyyear", "censustractandblock", "logerror", "transactiondate",
    "airconditioningdesc", "architecturalstyledesc", "buildingclassdesc", "heatingorsystemdesc",
    "storydesc", "propertylandusedesc", "typeconstructiondesc",
]

# Output name -> source column, for the renamed columns.
LISTING_RENAMES = {
    "bathrooms": "bathroomcnt",
    "bedrooms": "bedroomcnt",
    "garagesqft": "garagetotalsqft",
    "lotsize": "lotsizesquarefeet",
    "tax_value": "taxvaluedollarcnt",
}

_STRING_COLUMNS = {
    "propertycountylandusecode", "propertyzoningdesc", "taxdelinquencyflag", "transactiondate",
    "airconditioningdesc", "architecturalstyledesc", "buildingclassdesc", "heatingorsystemdesc",
    "storydesc", "propertylandusedesc", "typeconstructiondesc",
}

LISTING_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c == "parcelid" else
                  T.StringType() if c in _STRING_COLUMNS else T.DoubleType(), True)
    for c in LISTING_COLUMNS
])

# Latest sale first: greatest date text, then greatest record id.
SALE_ORDER = ["transactiondate", "id"]

SINGLE_FAMILY = "Single Family Residential"
EXCLUDED_UNIT_COUNTS = [0.0, 2.0, 3.0]
EXCLUDED_BEDROOMS = [0.0]

EXTRACT_VERSION = "v1"


def latest_sales(sales: DataFrame) -> DataFrame:
    """One sale per parcel: the greatest transaction date, ties by greatest id."""
    return relational.latest_per_key(
        sales.select("parcelid", "transactiondate", "id", "logerror"), "parcelid", SALE_ORDER)


def listing_join(parcels: DataFrame, sales: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Parcels with their sales and decoded type ids, projected to the 58 columns."""
    joined = relational.inner_join_using(parcels, sales, "parcelid")
    joined = relational.left_lookup_joins(joined, lookups)
    return relational.project_rename(joined, LISTING_COLUMNS, LISTING_RENAMES)


def build_latest_listings(parcels: DataFrame, sales: DataFrame,
                          lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """The latest-listing extract.

    Parcel ids are unique in the parcel table, so keeping the latest sale per
    parcel before the join gives the same rows as keeping it after, while the
    join then meets one sale per parcel.  The keep-latest aggregate already
    hash-partitions sales by parcelid, which the join reuses.
    """
    return listing_join(parcels, latest_sales(sales), lookups)


def latest_listings_from(spark: SparkSession, folder: str) -> DataFrame:
    return build_latest_listings(tables.parcels(spark, folder), tables.sales(spark, folder),
                                 tables.lookups(spark, folder))


def extract_path(spark: SparkSession, folder: str, store_dir: str | None = None) -> str:
    return store.store_path(spark, f"latest_listings_{EXTRACT_VERSION}", folder, store_dir=store_dir)


def acquire_latest_listings(spark: SparkSession, folder: str, store_dir: str | None = None,
                            refresh: bool = False) -> DataFrame:
    """The stored latest-listing extract; built and stored on first use."""
    path = extract_path(spark, folder, store_dir)
    return store.cached_parquet(spark, path, lambda: latest_listings_from(spark, folder), refresh=refresh)


def split_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's train / validate / test split from a seeded hash of its parcel id."""
    return features.train_validate_test(acquire_latest_listings(spark, folder), "parcelid").select("parcelid", "split")


def split_listings_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-size split: a fifth of the listings for test, a quarter of the rest for validate."""
    return (features.train_validate_test_exact(acquire_latest_listings(spark, folder), "parcelid")
            .select("parcelid", "split"))


def single_family(df: DataFrame) -> DataFrame:
    """Single-family rows: exact land-use text, unit count not 0, 2 or 3, bedrooms not 0.

    The two negated tests keep NULLs, so unknown unit or bedroom counts pass.
    """
    return df.filter(
        (F.col("propertylandusedesc") == F.lit(SINGLE_FAMILY))
        & relational.not_in_keep_nulls(F.col("unitcnt"), EXCLUDED_UNIT_COUNTS)
        & relational.not_in_keep_nulls(F.col("bedrooms"), EXCLUDED_BEDROOMS))


def wrangle(df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.75,
            outlier_columns: tuple[str, ...] = ("bathrooms",)) -> DataFrame:
    """Segment, drop sparse columns then rows, and trim outliers on ``outlier_columns``."""
    seg = single_family(df)
    kept = clean.handle_missing(seg, prop_required_column, prop_required_row)
    return clean.iqr_filter_sequential(kept, list(outlier_columns))


def single_family_segment(spark: SparkSession, folder: str) -> DataFrame:
    return single_family(acquire_latest_listings(spark, folder))


def wrangle_single_family(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned single-family listings; reports where the profile of the rows before cleaning is stored."""
    _, path = stored_profile(spark, folder)
    LOG.info("profile of the single-family listings before cleaning: %s", path)
    return wrangle(acquire_latest_listings(spark, folder))


def stored_profile(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """The column profile of the single-family rows before cleaning, made once for each extract, and its path."""
    rows = single_family(acquire_latest_listings(spark, folder))
    path = store.store_path(spark, f"single_family_profile_{EXTRACT_VERSION}", folder, store.completed_at(spark, extract_path(spark, folder)))
    return store.cached_parquet(spark, path, lambda: profile.column_profile(rows).coalesce(1)), path


def single_family_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of the single-family rows; prints the first three of them."""
    single_family_first_rows(spark, folder).show(truncate=False)
    return stored_profile(spark, folder)[0]


def single_family_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    return relational.head(single_family(acquire_latest_listings(spark, folder)), ["parcelid"], 3)


def listings_nulls_by_column(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nulls_by_column(acquire_latest_listings(spark, folder))


def listings_nulls_by_row(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nulls_by_row(acquire_latest_listings(spark, folder))


def single_family_bedroom_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(single_family(acquire_latest_listings(spark, folder)), "bedrooms")


def land_use_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(acquire_latest_listings(spark, folder), "propertylandusedesc")


def listing_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    return relational.head(acquire_latest_listings(spark, folder), ["parcelid"], 3)


def listings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with its 1-based place in (transactiondate nulls first, parcelid) order."""
    df = acquire_latest_listings(spark, folder)
    return relational.order_with_position(
        df, [F.col("transactiondate").asc_nulls_first(), F.col("parcelid").asc()])


_SALE_COLUMNS = {"logerror", "transactiondate"}
_LABEL_COLUMNS = {label: (table, key) for table, key, label in tables.LOOKUPS}


def listing_join_sql(quote: str = '"') -> str:
    """The nine-table listing join (every sale, no keep-latest) as SQL for a database.

    Column names are quoted, so the text works where the tables were created
    with case-sensitive lower-case names.  Table names are left bare.
    """
    def q(name: str) -> str:
        return f"{quote}{name}{quote}"

    select = []
    for c in LISTING_COLUMNS:
        if c in _SALE_COLUMNS:
            select.append(f"t.{q(c)}")
        elif c in _LABEL_COLUMNS:
            select.append(f"l{list(_LABEL_COLUMNS).index(c)}.{q(c)}")
        else:
            src = LISTING_RENAMES.get(c, c)
            select.append(f"p.{q(src)} AS {q(c)}" if src != c else f"p.{q(c)}")
    joins = [f"JOIN parcel_transactions t ON t.{q('parcelid')} = p.{q('parcelid')}"]
    for i, (label, (table, key)) in enumerate(_LABEL_COLUMNS.items()):
        joins.append(f"LEFT JOIN {table} l{i} ON l{i}.{q(key)} = p.{q(key)}")
    return "SELECT " + ", ".join(select) + " FROM parcel_attributes p " + " ".join(joins)
