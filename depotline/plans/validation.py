"""Checks of current rows against the documented rules of each field.

Rows that keep every rule go to a clean table and the others, whole, to a quarantine
table.  Both are written by the same job as two partitions of one folder, so every
row is in exactly one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.calendar import iso_date
from depotline.plans.serving import current
from depotline.schema import DATASETS, PUBLISH_ORDER
from depotline.session import fresh_work_dir


def _one_of(*values: str):
    return lambda text: text.isin(*values)


def _matches(pattern: str):
    return lambda text: text.rlike(pattern)


def _dated(first: str, last: str):
    return lambda text: (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                         & iso_date(text).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def _number(low: str, high: str, pattern: str = r"^-?[0-9]+(\.[0-9]+)?\z"):
    def keeps(text: Column) -> Column:
        value = F.regexp_replace(text, "[$,]", "").try_cast("decimal(38,6)")
        return text.rlike(pattern) & value.between(F.lit(low).cast("decimal(38,6)"), F.lit(high).cast("decimal(38,6)"))
    return keeps


def _money(low: str, high: str):
    return _number(low, high, r"^\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\.[0-9]{2}\z")


# What each field has to keep to, bounds included.
RULES = {
    "customers": {
        "customer_tier": _one_of("Bronze", "Silver", "Gold", "Platinum"),
        "phone": _matches(r"^\([0-9]{3}\) [0-9]{3}-[0-9]{4}\z"),
        "registration_date": _dated("2023-01-01", "2024-12-31"),
    },
    "products": {
        "category": _one_of("Electronics", "Clothing", "Home & Garden", "Books", "Sports", "Beauty"),
        "price": _money("5.99", "999.99"),
        "stock_quantity": _number("0", "500"),
        "rating": _number("1", "5"),
    },
    "warehouses": {"state": _matches(r"^[A-Za-z]{2}\z")},
    "orders": {
        "status": _one_of("Pending", "Processing", "Shipped", "Delivered", "Cancelled"),
        "order_date": _dated("2024-01-01", "2024-12-31"),
        "quantity": _number("1", "5"),
        "total_amount": _money("5.99", "2999.99"),
    },
}


def broken_rules(dataset: str) -> Column:
    """``array<struct<field, value>>`` of the fields that break their rule; null does."""
    checks = []
    for field, keeps in RULES[dataset].items():
        value = F.col(field).cast("string")
        checks.append(F.when(~F.coalesce(keeps(value), F.lit(False)),
                             F.struct(F.lit(field).alias("field"), value.alias("value"))))
    return F.filter(F.array(*checks), lambda found: found.isNotNull())


def split_by_rules(rows: DataFrame, dataset: str, path: str) -> DataFrame:
    """Write ``rows`` below ``path`` as ``checked=clean`` and ``checked=quarantine`` and
    return them as read back; ``broken`` lists what a row breaks."""
    judged = rows.withColumn("broken", broken_rules(dataset))
    (judged.withColumn("checked", F.when(F.size("broken") == 0, "clean").otherwise("quarantine"))
     .write.partitionBy("checked").parquet(path))
    return rows.sparkSession.read.schema(judged.schema.add("checked", "string")).parquet(path)


def validate_entities(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each broken rule of the current rows of all datasets, with the value as stored."""
    root = root or fresh_work_dir(spark, "validated")
    found = []
    for name in PUBLISH_ORDER:
        rows = split_by_rules(current(spark, tables_dir, name), name, f"{root}/{name}")
        found.append(rows.where("checked = 'quarantine'")
                     .select(F.lit(name).alias("dataset_name"), F.col(DATASETS[name].key).alias("id"),
                             F.inline("broken")))
    return reduce(DataFrame.union, found)
