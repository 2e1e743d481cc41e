"""Exports of the serving tables and their read-back.

Each job writes to a new folder below the shared checkpoint folder and returns
what reading the files back gives, so a run shows that nothing is lost.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotline.functions.jsontext import json_document
from depotline.plans.serving import current
from depotline.schema import CUSTOMERS, ORDERS, conform
from depotline.session import fresh_work_dir
from depotline.sources.files import land_json, read_csv, read_json_arrays, write_csv, write_json_arrays
from depotline.sources.tables import read_bronze


def _without_ingest_time(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "_ingest_timestamp"])


def serving_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(current(spark, tables_dir, "customers"), CUSTOMERS)


def serving_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(current(spark, tables_dir, "orders"), ORDERS)


def export_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the serving customers as CSV and read them back with the schema."""
    schema = _without_ingest_time(CUSTOMERS.schema)
    customers = serving_customers(spark, tables_dir).select(*schema.fieldNames())
    path = path or fresh_work_dir(spark, "customers-csv")
    if not write_csv(customers, path):
        return spark.createDataFrame([], schema)
    return read_csv(spark, path, schema)


def export_json_array(spark: SparkSession, tables_dir: str, path: str | None = None,
                      max_records: int = 10_000) -> DataFrame:
    """Export the serving orders as JSON array files of at most ``max_records``
    records each and read them back."""
    schema = _without_ingest_time(ORDERS.schema)
    orders = serving_orders(spark, tables_dir).select(*schema.fieldNames())
    path = path or fresh_work_dir(spark, "orders-json")
    if not write_json_arrays(orders, path, max_records):
        return spark.createDataFrame([], schema)
    return read_json_arrays(spark, path, schema)


def land_serving_orders(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Land the serving orders as JSON Lines in the dated landing folder of the newest
    ingest time, and read them back with their folder."""
    schema = _without_ingest_time(ORDERS.schema)
    run_time = read_bronze(spark, tables_dir, "orders").agg(F.unix_micros(F.max("_ingest_timestamp"))).first()[0]
    root = landing_root or fresh_work_dir(spark, "landing")
    folder = run_time is not None and land_json(
        serving_orders(spark, tables_dir).select(*schema.fieldNames()), root, "orders",
        datetime.fromtimestamp(run_time / 1e6, timezone.utc), known_non_empty=True)
    if not folder:
        return spark.createDataFrame([], StructType([StructField("folder", StringType()), *schema.fields]))
    return (spark.read.schema(schema).json(folder)
            .select(F.lit(folder[len(root.rstrip("/")) + 1:]).alias("folder"), *schema.fieldNames()))


def order_documents(orders: DataFrame) -> DataFrame:
    """One JSON document per serving order, members in serving column order."""
    members = [(f.name, F.col(f.name), f.dataType) for f in ORDERS.schema.fields]
    return orders.select("order_id", json_document(members).alias("document"))


def export_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each serving order as the JSON document the HTTP API returns."""
    return order_documents(serving_orders(spark, tables_dir))
