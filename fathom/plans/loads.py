"""Checked loading of sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.sources import store, tables
from fathom.sources.validate import load_checked_sales


def quarantine_path(spark: SparkSession, folder: str, store_dir: str | None = None) -> str:
    return store.store_path(spark, "sales_quarantine", folder, store_dir=store_dir)


def validate_transactions_load(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Every sale record labelled valid or with its first failure; failures are quarantined."""
    return load_checked_sales(spark, tables.table_path(folder, "parcel_transactions"),
                              tables.table_path(folder, "parcel_attributes"),
                              quarantine_path(spark, folder, store_dir))
