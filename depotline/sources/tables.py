"""Readers for the tables the jobs consume.

Each table is one Parquet dataset named ``<name>.parquet`` below a tables
folder.  Readers return lazy DataFrames, so filters and column selections made
later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BRONZE_TABLES = {
    "orders": "bronze_orders",
    "customers": "bronze_customers",
    "products": "bronze_products",
    "warehouses": "bronze_warehouses",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """The Bronze history of one dataset (orders, customers, products, warehouses)."""
    return read_table(spark, tables_dir, BRONZE_TABLES[dataset])


def read_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def read_publish_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "publish_marks")
