"""Edit requests from the operations desk applied to the serving tables.

Only the allowed field is editable (``customer_tier`` for customers, ``status``
for orders).  Values are written exactly as given; any status transition is
allowed.  A later publish of the same key overwrites the edit, as publishing
replaces every non-key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.operators.current import INGEST_TS
from depotline.operators.merge import applicable_edits, apply_field_edits, rejected_edits
from depotline.plans.serving import current
from depotline.sources.tables import read_bronze, read_table


def apply_tier_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving customers with ``customer_tier`` after the tier edits."""
    edits = read_table(spark, tables_dir, "tier_edits")
    customers = apply_field_edits(current(spark, tables_dir, "customers"), edits,
                                  "customer_id", "customer_tier")
    return customers.select("customer_id", "customer_tier")


def apply_status_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving orders with ``status`` after the status edits."""
    edits = read_table(spark, tables_dir, "status_edits")
    orders = apply_field_edits(current(spark, tables_dir, "orders"), edits, "order_id", "status")
    return orders.select("order_id", "status")


def rejected_tier_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier edits whose body holds no ``customer_tier`` (reported, not applied)."""
    return rejected_edits(read_table(spark, tables_dir, "tier_edits"), "customer_tier")


def rejected_status_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status edits whose body holds no ``status`` (reported, not applied)."""
    return rejected_edits(read_table(spark, tables_dir, "status_edits"), "status")


def edits_overwritten_by_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicable status edits and the first later ingest of the same order,
    whose publish overwrites the edit (null when none has arrived)."""
    edits = applicable_edits(read_table(spark, tables_dir, "status_edits"), "status")
    stamps = read_bronze(spark, tables_dir, "orders").select("order_id", INGEST_TS).distinct()
    joined = edits.select("edit_id", "order_id", "requested_at", F.col("_value").alias("new_status")) \
        .join(stamps, "order_id")
    return (joined.groupBy("edit_id", "order_id", "requested_at", "new_status")
            .agg(F.min(F.when(F.col(INGEST_TS) > F.col("requested_at"), F.col(INGEST_TS)))
                 .alias("overwritten_at")))
