"""Library queries agree with their SQL statements run by DuckDB on the same tables."""

import glob
import os

import duckdb
import pytest

from rows import assert_same_rows
from fathom.plans import listings, loads, mall, flowers, parcels
from fathom.plans import sql

QUERIES = {
    "acquire_latest_listings": listings.acquire_latest_listings,
    "single_family_segment": listings.single_family_segment,
    "single_family_bedroom_counts": listings.single_family_bedroom_counts,
    "land_use_counts": listings.land_use_counts,
    "listings_nulls_by_column": listings.listings_nulls_by_column,
    "listings_nulls_by_row": listings.listings_nulls_by_row,
    "listing_first_rows": listings.listing_first_rows,
    "listings_by_date": listings.listings_by_date,
    "split_listings": listings.split_listings,
    "split_listings_exact": listings.split_listings_exact,
    "split_mall_customers": mall.split_mall_customers,
    "tract_code_extract": parcels.tract_code_extract,
    "county_name_map": parcels.county_name_map,
    "transaction_dates_parse": parcels.transaction_dates_parse,
    "error_transforms": parcels.error_transforms,
    "distinct_zips": parcels.distinct_zips,
    "zip_error_means": parcels.zip_error_means,
    "error_quartiles": parcels.error_quartiles,
    "tax_value_iqr_filter": parcels.tax_value_iqr_filter,
    "mall_outlier_rows": mall.mall_outlier_rows,
    "flower_minmax_scale": flowers.flower_minmax_scale,
    "validate_transactions_load": loads.validate_transactions_load,
}


def duck(folder):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    got = QUERIES[name](spark, folder)
    expected = duck(folder).sql(sql.STATEMENTS[name])
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.fetchall())
