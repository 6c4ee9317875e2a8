"""Reading the catalogue tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOGUE = "catalogue_records"
FEED_DROPS = "feed_drops"
STAGING_LOADS = "staging_loads"
WITHDRAWALS = "withdrawals"
COMMUNE_PRODUCTS = "commune_products"
TERRITORIES = "territories"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOGUE)


def staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STAGING_LOADS)


def territories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TERRITORIES)


def withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WITHDRAWALS)


def communes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COMMUNE_PRODUCTS)


def feed_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_DROPS)
