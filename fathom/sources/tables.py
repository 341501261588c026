"""Named parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven type lookups of the property data: (lookup table, id column, label column).
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def parcels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parcel_attributes")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parcel_transactions")


def lookups(spark: SparkSession, folder: str) -> list[tuple[DataFrame, str]]:
    """Each lookup table with its join key."""
    return [(read_table(spark, folder, t), key) for t, key, _ in LOOKUPS]


def mall_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mall_customers")


def flowers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flower_measurements")
