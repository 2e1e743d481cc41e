"""Current serving rows derived from the Bronze history of each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.calendar import iso_date
from depotline.functions.money import parse_money
from depotline.operators.current import current_rows
from depotline.schema import DATASETS
from depotline.sources.tables import read_bronze


def current(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Current row per key of one dataset's Bronze history, Bronze columns kept."""
    return current_rows(read_bronze(spark, tables_dir, dataset), DATASETS[dataset].key)


def current_orders_valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with ``order_day`` (date) and exact ``amount`` columns."""
    return (current(spark, tables_dir, "orders")
            .withColumn("order_day", iso_date(F.col("order_date")))
            .withColumn("amount", parse_money(F.col("total_amount"))))
