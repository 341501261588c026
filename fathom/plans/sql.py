"""SQL statements of query results, over views named like the tables.

They state what a query returns in plain SQL (DuckDB dialect), so the Spark
jobs can be checked against an independent engine on the same tables.
"""

from __future__ import annotations

# Every sale joined to its parcel and the seven type labels, in the extract's 58 columns,
# plus the sale id for the keep-latest rule.
LISTING_JOIN = """
SELECT p.parcelid, p.basementsqft, p.bathroomcnt AS bathrooms, p.bedroomcnt AS bedrooms,
  p.calculatedbathnbr, p.finishedfloor1squarefeet, p.calculatedfinishedsquarefeet,
  p.finishedsquarefeet12, p.finishedsquarefeet13, p.finishedsquarefeet15, p.finishedsquarefeet50,
  p.finishedsquarefeet6, p.fips, p.fireplacecnt, p.fullbathcnt, p.garagecarcnt, p.garagetotalsqft AS
  garagesqft, p.hashottuborspa, p.latitude, p.longitude, p.lotsizesquarefeet AS lotsize, p.poolcnt,
  p.poolsizesum, p.pooltypeid10, p.pooltypeid2, p.pooltypeid7, p.propertycountylandusecode,
  p.propertyzoningdesc, p.rawcensustractandblock, p.regionidcity, p.regionidcounty,
  p.regionidneighborhood, p.regionidzip, p.roomcnt, p.threequarterbathnbr, p.unitcnt,
  p.yardbuildingsqft17, p.yardbuildingsqft26, p.yearbuilt, p.numberofstories, p.fireplaceflag,
  p.structuretaxvaluedollarcnt, p.taxvaluedollarcnt AS tax_value, p.assessmentyear,
  p.landtaxvaluedollarcnt, p.taxamount, p.taxdelinquencyflag, p.taxdelinquencyyear,
  p.censustractandblock, t.logerror, t.transactiondate, airconditioningtype.airconditioningdesc,
  architecturalstyletype.architecturalstyledesc, buildingclasstype.buildingclassdesc,
  heatingorsystemtype.heatingorsystemdesc, storytype.storydesc,
  propertylandusetype.propertylandusedesc, typeconstructiontype.typeconstructiondesc,
  t.id AS sale_id
FROM parcel_attributes p
JOIN parcel_transactions t ON t.parcelid = p.parcelid
LEFT JOIN airconditioningtype ON airconditioningtype.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype ON architecturalstyletype.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype ON buildingclasstype.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype ON heatingorsystemtype.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN storytype ON storytype.storytypeid = p.storytypeid
LEFT JOIN propertylandusetype ON propertylandusetype.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN typeconstructiontype ON typeconstructiontype.typeconstructiontypeid = p.typeconstructiontypeid
"""

# One row per parcel: its latest sale (greatest date text, then greatest sale id).
LATEST_LISTINGS = f"""
SELECT * EXCLUDE (sale_id, _rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, sale_id DESC) AS _rn
  FROM ({LISTING_JOIN}))
WHERE _rn = 1
"""

# Every sale's listing row, before keeping the latest per parcel.
ALL_SALE_LISTINGS = f"SELECT * EXCLUDE (sale_id) FROM ({LISTING_JOIN})"

SINGLE_FAMILY = f"""
SELECT * FROM ({LATEST_LISTINGS})
WHERE propertylandusedesc = 'Single Family Residential'
  AND (unitcnt IS NULL OR unitcnt NOT IN (0, 2, 3))
  AND (bedrooms IS NULL OR bedrooms <> 0)
"""

BEDROOM_COUNTS = f"""
SELECT bedrooms, count(*) AS count FROM ({SINGLE_FAMILY}) WHERE bedrooms IS NOT NULL GROUP BY bedrooms
"""

LAND_USE_COUNTS = f"""
SELECT propertylandusedesc, count(*) AS count FROM ({LATEST_LISTINGS})
WHERE propertylandusedesc IS NOT NULL GROUP BY propertylandusedesc
"""

FIRST_LISTINGS = f"SELECT * FROM ({LATEST_LISTINGS}) ORDER BY parcelid LIMIT 3"

LISTINGS_BY_DATE = f"""
SELECT row_number() OVER (ORDER BY transactiondate ASC NULLS FIRST, parcelid) AS position, *
FROM ({LATEST_LISTINGS})
"""

# The split hash: first eight hex digits of md5('333:' || key) over 2^32.
SPLIT_HASH = "CAST(('0x' || substr(md5('333:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0"

LISTING_SPLIT = f"""
SELECT parcelid, CASE WHEN h < 0.2 THEN 'test' WHEN h < 0.4 THEN 'validate' ELSE 'train' END AS split
FROM (SELECT parcelid, {SPLIT_HASH.format(key='parcelid')} AS h FROM ({LATEST_LISTINGS}))
"""

CUSTOMER_SPLIT = f"""
SELECT customer_id, CASE WHEN h < 0.2 THEN 'test' WHEN h < 0.4 THEN 'validate' ELSE 'train' END AS split
FROM (SELECT customer_id, {SPLIT_HASH.format(key='customer_id')} AS h FROM mall_customers)
"""

LISTING_SPLIT_EXACT = f"""
WITH r AS (
  SELECT parcelid, row_number() OVER (ORDER BY h, parcelid) AS pos, count(*) OVER () AS n
  FROM (SELECT parcelid, {SPLIT_HASH.format(key='parcelid')} AS h FROM ({LATEST_LISTINGS})))
SELECT parcelid,
  CASE WHEN pos <= ceil(0.2 * n) THEN 'test'
       WHEN pos <= ceil(0.2 * n) + ceil(0.25 * (n - ceil(0.2 * n))) THEN 'validate'
       ELSE 'train' END AS split
FROM r
"""

TRACT_CODES = """
SELECT parcelid, censustractandblock,
  CASE WHEN censustractandblock IS NULL OR isnan(censustractandblock) THEN NULL
       ELSE substr(CAST(CAST(censustractandblock AS HUGEINT) AS VARCHAR), 5, 6) END AS tract
FROM parcel_attributes
"""

COUNTY_NAMES = """
SELECT parcelid, fips,
  CASE WHEN fips = 6037 THEN 'Los Angeles' WHEN fips = 6059 THEN 'Orange'
       WHEN fips = 6111 THEN 'Ventura' END AS county
FROM parcel_attributes
"""

SALE_TIMESTAMPS = """
SELECT id, CAST(strptime(transactiondate, '%Y-%m-%d') AS TIMESTAMP) AS transactiondate
FROM parcel_transactions
"""

ERROR_TRANSFORMS = """
SELECT id, logerror,
  CASE WHEN isnan(logerror) THEN NULL ELSE abs(logerror) END AS abslogerror,
  CASE WHEN isnan(logerror) THEN NULL ELSE pow(10, logerror) END AS inverselogerror
FROM parcel_transactions
"""

DISTINCT_ZIPS = """
SELECT DISTINCT regionidzip FROM parcel_attributes WHERE regionidzip IS NOT NULL AND NOT isnan(regionidzip)
"""

ZIP_ERROR_MEANS = """
WITH j AS (SELECT t.logerror, p.regionidzip FROM parcel_transactions t JOIN parcel_attributes p USING (parcelid))
SELECT regionidzip, count(*) AS n, avg(logerror) AS mean, (SELECT avg(logerror) FROM j) AS overall_mean
FROM j WHERE regionidzip IS NOT NULL GROUP BY regionidzip
"""

ERROR_QUARTILES = """
SELECT count(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.75) AS q3
FROM parcel_transactions WHERE NOT isnan(logerror)
"""

TAX_VALUE_INSIDE_FENCES = """
WITH q AS (
  SELECT quantile_cont(taxvaluedollarcnt, 0.25) AS q1, quantile_cont(taxvaluedollarcnt, 0.75) AS q3
  FROM parcel_attributes WHERE NOT isnan(taxvaluedollarcnt))
SELECT p.* FROM parcel_attributes p, q
WHERE p.taxvaluedollarcnt > q.q1 - 1.5 * (q.q3 - q.q1) AND p.taxvaluedollarcnt < q.q3 + 1.5 * (q.q3 - q.q1)
"""

MALL_OUTLIERS = " UNION ALL ".join(f"""
SELECT customer_id, '{c}' AS column, CAST({c} AS DOUBLE) AS value,
  CASE WHEN {c} > hi THEN 'upper' ELSE 'lower' END AS side, lo AS lower_fence, hi AS upper_fence
FROM mall_customers, (
  SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (
    SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM mall_customers))
WHERE {c} > hi OR {c} < lo
""" for c in ("age", "annual_income", "spending_score"))

FLOWER_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

FLOWER_MINMAX = "SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL "
    f"WHEN (SELECT max({c}) FROM flower_measurements WHERE NOT isnan({c})) = "
    f"(SELECT min({c}) FROM flower_measurements WHERE NOT isnan({c})) THEN 0.0 "
    f"ELSE ({c} - (SELECT min({c}) FROM flower_measurements WHERE NOT isnan({c}))) / "
    f"((SELECT max({c}) FROM flower_measurements WHERE NOT isnan({c})) - "
    f"(SELECT min({c}) FROM flower_measurements WHERE NOT isnan({c}))) END AS {c}"
    for c in FLOWER_MEASURES) + ", species FROM flower_measurements"

ZIP_ERROR_STATS = """
SELECT p.regionidzip, count(*) AS n, avg(t.logerror) AS mean, var_samp(t.logerror) AS var
FROM parcel_transactions t JOIN parcel_attributes p USING (parcelid)
WHERE p.regionidzip IS NOT NULL AND NOT isnan(p.regionidzip)
GROUP BY p.regionidzip
"""

DAILY_SALE_COUNTS = """
SELECT transactiondate, count(*) AS sales, avg(logerror) AS mean_logerror
FROM parcel_transactions GROUP BY transactiondate
"""

LATEST_SALES = """
SELECT id, parcelid, logerror, transactiondate FROM (
  SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, id DESC) AS _rn
  FROM parcel_transactions)
WHERE _rn = 1
"""

CHECKED_SALES = """
SELECT id, parcelid, logerror, CAST(try_strptime(transactiondate, '%Y-%m-%d') AS DATE) AS transactiondate,
  reason IS NULL AS valid, reason
FROM (
  SELECT t.*,
    CASE WHEN id IS NULL OR parcelid IS NULL OR logerror IS NULL OR transactiondate IS NULL THEN 'null_field'
         WHEN try_strptime(transactiondate, '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN isnan(logerror) OR isinf(logerror) THEN 'bad_error'
         WHEN NOT EXISTS (SELECT 1 FROM parcel_attributes p WHERE p.parcelid = t.parcelid) THEN 'unknown_parcel'
    END AS reason
  FROM parcel_transactions t) t
"""

# Text columns of the listing extract; every other column is numeric and may hold NaN.
LISTING_TEXT_COLUMNS = (
    "propertycountylandusecode", "propertyzoningdesc", "taxdelinquencyflag", "transactiondate",
    "airconditioningdesc", "architecturalstyledesc", "buildingclassdesc", "heatingorsystemdesc",
    "storydesc", "propertylandusedesc", "typeconstructiondesc",
)


def _missing(column: str) -> str:
    if column in LISTING_TEXT_COLUMNS:
        return f"({column} IS NULL)"
    return f"({column} IS NULL OR isnan({column}))"


# Output columns of the listing extract, in order.
LISTING_NAMES = (
    "parcelid", "basementsqft", "bathrooms", "bedrooms", "calculatedbathnbr",
    "finishedfloor1squarefeet", "calculatedfinishedsquarefeet", "finishedsquarefeet12",
    "finishedsquarefeet13", "finishedsquarefeet15", "finishedsquarefeet50", "finishedsquarefeet6",
    "fips", "fireplacecnt", "fullbathcnt", "garagecarcnt", "garagesqft",
    "hashottuborspa", "latitude", "longitude", "lotsize", "poolcnt", "poolsizesum", "pooltypeid10",
    "pooltypeid2", "pooltypeid7", "propertycountylandusecode", "propertyzoningdesc",
    "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidneighborhood",
    "regionidzip", "roomcnt", "threequarterbathnbr", "unitcnt", "yardbuildingsqft17",
    "yardbuildingsqft26", "yearbuilt", "numberofstories", "fireplaceflag",
    "structuretaxvaluedollarcnt", "tax_value", "assessmentyear", "landtaxvaluedollarcnt",
    "taxamount", "taxdelinquencyflag", "taxdelinquencyyear", "censustractandblock", "logerror",
    "transactiondate", "airconditioningdesc", "architecturalstyledesc", "buildingclassdesc",
    "heatingorsystemdesc", "storydesc", "propertylandusedesc", "typeconstructiondesc",
)

LISTING_NULLS_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count_if({_missing(c)}) AS num_rows_missing, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if({_missing(c)}) / count(*) END "
    f"AS percent_rows_missing FROM ({LATEST_LISTINGS})"
    for c in LISTING_NAMES)

LISTING_NULLS_BY_ROW = f"""
SELECT num_cols_missing, 100.0 * num_cols_missing / {len(LISTING_NAMES)} AS percent_cols_missing, count(*) AS count
FROM (SELECT CAST({" + ".join(f"CAST({_missing(c)} AS INTEGER)" for c in LISTING_NAMES)} AS INTEGER)
        AS num_cols_missing FROM ({LATEST_LISTINGS}))
GROUP BY num_cols_missing
"""

STATEMENTS: dict[str, str] = {
    "listings_nulls_by_column": LISTING_NULLS_BY_COLUMN,
    "listings_nulls_by_row": LISTING_NULLS_BY_ROW,
    "acquire_latest_listings": LATEST_LISTINGS,
    "csv_listing_scan": LATEST_LISTINGS,
    "merge_sales_into_listings": LATEST_LISTINGS,
    "jdbc_listing_query_scan": ALL_SALE_LISTINGS,
    "jdbc_customer_scan": "SELECT * FROM mall_customers",
    "single_family_segment": SINGLE_FAMILY,
    "single_family_bedroom_counts": BEDROOM_COUNTS,
    "land_use_counts": LAND_USE_COUNTS,
    "listing_first_rows": FIRST_LISTINGS,
    "listings_by_date": LISTINGS_BY_DATE,
    "split_listings": LISTING_SPLIT,
    "split_listings_exact": LISTING_SPLIT_EXACT,
    "split_mall_customers": CUSTOMER_SPLIT,
    "tract_code_extract": TRACT_CODES,
    "county_name_map": COUNTY_NAMES,
    "transaction_dates_parse": SALE_TIMESTAMPS,
    "error_transforms": ERROR_TRANSFORMS,
    "distinct_zips": DISTINCT_ZIPS,
    "zip_error_means": ZIP_ERROR_MEANS,
    "error_quartiles": ERROR_QUARTILES,
    "tax_value_iqr_filter": TAX_VALUE_INSIDE_FENCES,
    "mall_outlier_rows": MALL_OUTLIERS,
    "flower_minmax_scale": FLOWER_MINMAX,
    "stream_zip_error_stats": ZIP_ERROR_STATS,
    "stream_daily_sale_counts": DAILY_SALE_COUNTS,
    "stream_latest_sale_per_parcel": LATEST_SALES,
    "validate_transactions_load": CHECKED_SALES,
}
