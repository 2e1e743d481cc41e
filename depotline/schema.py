"""Serving table definitions: keys, ordered typed columns and text limits.

Bronze keeps every field it has ever seen.  The serving tables keep a fixed,
ordered list of typed columns per dataset; text columns carry a length limit
that publishing enforces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

COORDINATE = DecimalType(9, 6)


@dataclass(frozen=True)
class ServingColumn:
    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Dataset:
    name: str
    key: str
    columns: tuple[ServingColumn, ...]
    editable: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.data_type, c.name != self.key)
                           for c in self.columns])


def _text(name: str, limit: int) -> ServingColumn:
    return ServingColumn(name, StringType(), limit)


_TS = ServingColumn("_ingest_timestamp", TimestampType())

CUSTOMERS = Dataset("customers", "customer_id", (
    ServingColumn("customer_id", LongType()), _text("first_name", 100), _text("last_name", 100),
    _text("email", 255), _text("phone", 40), _text("address", 500),
    ServingColumn("registration_date", DateType()), _text("customer_tier", 30),
    ServingColumn("latitude", COORDINATE), ServingColumn("longitude", COORDINATE), _TS),
    editable=("customer_tier",))

PRODUCTS = Dataset("products", "product_id", (
    ServingColumn("product_id", LongType()), _text("product_name", 255), _text("category", 100),
    _text("price", 32), _text("description", 1000), ServingColumn("stock_quantity", IntegerType()),
    _text("brand", 100), ServingColumn("rating", DecimalType(3, 1)), _TS))

WAREHOUSES = Dataset("warehouses", "warehouse_id", (
    ServingColumn("warehouse_id", LongType()), _text("name", 200), _text("city", 100),
    _text("state", 50), _text("postal_code", 20), ServingColumn("latitude", COORDINATE),
    ServingColumn("longitude", COORDINATE), _TS))

ORDERS = Dataset("orders", "order_id", (
    ServingColumn("order_id", LongType()), ServingColumn("customer_id", LongType()),
    ServingColumn("product_id", LongType()), ServingColumn("order_date", DateType()),
    ServingColumn("quantity", IntegerType()), _text("total_amount", 32), _text("status", 40),
    _text("shipping_address", 500), ServingColumn("warehouse_id", LongType()),
    ServingColumn("estimated_transit_days", IntegerType()),
    ServingColumn("estimated_delivery_date", DateType()), _TS),
    editable=("status",))

DATASETS = {d.name: d for d in (CUSTOMERS, PRODUCTS, WAREHOUSES, ORDERS)}
PUBLISH_ORDER = ("customers", "products", "warehouses", "orders")

WATERMARK_SCHEMA = StructType([
    StructField("dataset_name", StringType(), False),
    StructField("last_ingest_timestamp", TimestampType(), True),
    StructField("updated_at", TimestampType(), False),
])


def typed_value(column: Column, data_type: DataType) -> Column:
    """Convert a Bronze value to its serving type; null when it does not convert."""
    if isinstance(data_type, DateType):
        return F.try_to_date(column.cast("string"), "yyyy-MM-dd")
    return column.try_cast(data_type)


def conform(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Project Bronze rows onto the ordered, typed serving columns.

    Extra Bronze columns are dropped; a serving column missing from the input
    is an error (migrate legacy tables first).
    """
    missing = [c for c in dataset.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"{dataset.name}: columns missing from input: {missing}")
    return df.select(*[typed_value(F.col(c.name), c.data_type).alias(c.name)
                       for c in dataset.columns])


def conform_problems(df: DataFrame, dataset: Dataset) -> Column:
    """Per-row text naming the first problem that blocks publishing, else null:
    a null key, a value that fails its cast, or text over its length limit."""
    checks = [F.when(F.col(dataset.key).isNull(), F.lit(f"null {dataset.key}"))]
    for c in dataset.columns:
        src = F.col(c.name)
        if c.max_length is not None:
            checks.append(F.when(F.length(src.cast("string")) > c.max_length,
                                 F.lit(f"{c.name} longer than {c.max_length}")))
        if not isinstance(c.data_type, StringType):
            checks.append(F.when(src.isNotNull() & typed_value(src, c.data_type).isNull(),
                                 F.lit(f"{c.name} does not convert to {c.data_type.simpleString()}")))
    return F.coalesce(*checks)
