"""Version history of customers, products and orders.

Bronze keeps every ingested version.  At one ``_ingest_timestamp`` only the
row winning the tie counts as a version (``versions_per_stamp``); replayed old
rows are versions like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.calendar import iso_date, utc_date
from depotline.functions.money import parse_money
from depotline.operators.current import (INGEST_TS, at_or_before, current_rows, since_mark,
                                         stored_mark, versions_per_stamp)
from depotline.operators.sequence import previous_in_key, starts_new_run
from depotline.plans.serving import current
from depotline.schema import ORDERS
from depotline.sources.tables import read_bronze, read_publish_marks

_MICROS_PER_HOUR = 3_600_000_000


def customer_tier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of each customer's tier (slowly changing history)."""
    versions = versions_per_stamp(read_bronze(spark, tables_dir, "customers"), "customer_id")
    versions = versions.select("customer_id", INGEST_TS, "customer_tier")
    with_prev = previous_in_key(versions, ["customer_id"], INGEST_TS, ["customer_tier"])
    periods = (with_prev.where(starts_new_run("customer_tier", "prev_customer_tier",
                                              f"prev_{INGEST_TS}"))
               .select("customer_id", INGEST_TS, "customer_tier"))
    with_next = previous_in_key(periods, ["customer_id"], INGEST_TS, [], prefix="next_",
                                reverse=True)
    return with_next.select(
        "customer_id", F.col(INGEST_TS).alias("valid_from"),
        F.col(f"next_{INGEST_TS}").alias("valid_to"), "customer_tier",
        F.col(f"next_{INGEST_TS}").isNull().alias("is_current"))


def _status_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: counted versions in time order with consecutive equal
    statuses collapsed.  An order has a handful of versions, so one array per
    order is small."""
    versions = versions_per_stamp(read_bronze(spark, tables_dir, "orders"), "order_id")
    grouped = versions.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col(INGEST_TS).alias("ts"), "status"))).alias("v"),
        F.min(INGEST_TS).alias("first_seen"), F.max(INGEST_TS).alias("last_seen"))
    collapsed = F.expr(
        "transform(filter(sequence(0, size(v) - 1), "
        "i -> i = 0 OR NOT (v[i].status <=> v[i - 1].status)), i -> v[i].status)")
    return grouped.select("order_id", collapsed.alias("statuses"), "first_seen", "last_seen",
                          F.size("v").alias("versions"))


def order_status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses each order went through, first and last ingest, version count."""
    return _status_sequences(spark, tables_dir).withColumn("versions", F.col("versions").cast("int"))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often orders move from one status to the next (null is a value)."""
    seq = _status_sequences(spark, tables_dir)
    pairs = seq.where(F.size("statuses") >= 2).select(F.explode(F.expr(
        "transform(sequence(0, size(statuses) - 2), "
        "i -> named_struct('from_status', statuses[i], 'to_status', statuses[i + 1]))"))
        .alias("p"))
    return (pairs.groupBy(F.col("p.from_status").alias("from_status"),
                          F.col("p.to_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def order_fulfillment_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from an order's first Pending version to its first Delivered one."""
    orders = read_bronze(spark, tables_dir, "orders")
    ts = F.col(INGEST_TS)
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "Pending", ts)).alias("pending_at"),
        F.min(F.when(F.col("status") == "Delivered", ts)).alias("delivered_at"))
    return (per_order.where(F.col("pending_at").isNotNull() & F.col("delivered_at").isNotNull()
                            & (F.col("delivered_at") >= F.col("pending_at")))
            .withColumn("hours", (F.unix_micros("delivered_at") - F.unix_micros("pending_at"))
                        .cast("double") / _MICROS_PER_HOUR))


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's parsed price between consecutive versions."""
    versions = versions_per_stamp(read_bronze(spark, tables_dir, "products"), "product_id")
    valued = versions.select("product_id", INGEST_TS,
                             parse_money(F.col("price")).alias("price_value"))
    with_prev = previous_in_key(valued, ["product_id"], INGEST_TS, ["price_value"])
    return (with_prev.where(F.col(f"prev_{INGEST_TS}").isNotNull()
                            & (F.col("price_value") != F.col("prev_price_value")))
            .select("product_id", F.col(INGEST_TS).alias("changed_at"),
                    F.col("prev_price_value").alias("old_value"),
                    F.col("price_value").alias("new_value")))


def serving_orders_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The serving orders as they stood after the publish whose mark was ``as_of``
    (default: the stored orders mark)."""
    orders = read_bronze(spark, tables_dir, "orders")
    mark = (stored_mark(read_publish_marks(spark, tables_dir), "orders") if as_of is None
            else F.lit(as_of).cast("timestamp"))
    return (current_rows(at_or_before(orders, mark), "order_id")
            .select("order_id", "status", "total_amount", INGEST_TS))


def serving_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next orders publish inserts or updates, key by key."""
    orders = read_bronze(spark, tables_dir, "orders")
    mark = stored_mark(read_publish_marks(spark, tables_dir), "orders")
    compared = [c for c in ORDERS.column_names if c not in ("order_id", INGEST_TS)]
    before = current_rows(at_or_before(orders, mark), "order_id").select(
        "order_id", *[F.col(c).alias(f"old_{c}") for c in compared], F.lit(True).alias("_had"))
    after = current_rows(since_mark(orders, mark), "order_id").select(
        "order_id", *[F.col(c).alias(f"new_{c}") for c in compared])
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    joined = after.join(before, "order_id", "left")
    return joined.select(
        "order_id",
        F.when(F.col("_had").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.col("old_status"), F.col("new_status"),
        (F.col("_had").isNull() | ~same).alias("changed"))


def late_order_audit(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Orders first ingested more than ``days`` after their order date."""
    orders = read_bronze(spark, tables_dir, "orders")
    cur = current_rows(orders, "order_id", extra={"_first_ts": F.min(INGEST_TS)})
    out = cur.select("order_id", iso_date(F.col("order_date")).alias("order_date"),
                     utc_date(F.col("_first_ts")).alias("first_ingest"))
    out = out.withColumn("delay_days", F.datediff("first_ingest", "order_date"))
    return out.where(F.col("order_date").isNotNull() & (F.col("delay_days") > days))


def orders_with_tier_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each serving order with its customer's tier as known at the end of the
    order date, and the tier now.

    An as-of lookup without sending a hot customer's orders to one task: the
    orders are first reduced to distinct (customer, order date) pairs and the
    customer history to its last version per UTC day.  Per customer both are
    bounded by the number of calendar days, so the running "latest version so
    far" window is small; the answer is joined back on (customer, date).
    """
    orders = current(spark, tables_dir, "orders").select(
        "order_id", "customer_id", iso_date(F.col("order_date")).alias("order_day"))
    bronze_customers = read_bronze(spark, tables_dir, "customers")
    rest = [c for c in bronze_customers.columns if c not in ("customer_id", INGEST_TS, "_source_file")]
    day_last = (bronze_customers.groupBy("customer_id", utc_date(F.col(INGEST_TS)).alias("day"))
                .agg(F.max(F.struct(INGEST_TS, "_source_file", *rest)).alias("w"))
                .select("customer_id", "day", F.struct(F.col("w.customer_tier").alias("tier")).alias("known"),
                        F.lit(0).alias("kind")))
    points = (orders.where(F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
              .select("customer_id", F.col("order_day").alias("day")).distinct()
              .select("customer_id", "day", F.lit(None).cast("struct<tier:string>").alias("known"),
                      F.lit(1).alias("kind")))
    w = (Window.partitionBy("customer_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    as_of = (day_last.unionByName(points)
             .withColumn("latest", F.last("known", ignorenulls=True).over(w))
             .where(F.col("kind") == 1)
             .select("customer_id", F.col("day").alias("order_day"),
                     F.col("latest.tier").alias("tier_at_order")))
    pairs = orders.select("customer_id", "order_day").distinct()
    now = current(spark, tables_dir, "customers").select("customer_id", F.col("customer_tier").alias("tier_now"))
    pair_info = (pairs.join(as_of, ["customer_id", "order_day"], "left")
                 .join(now, "customer_id", "left")
                 .select(F.col("customer_id").alias("p_customer"), F.col("order_day").alias("p_day"),
                         "tier_at_order", "tier_now"))
    cond = (F.col("customer_id").eqNullSafe(F.col("p_customer"))
            & F.col("order_day").eqNullSafe(F.col("p_day")))
    joined = orders.join(pair_info, cond, "left")
    return joined.select("order_id", "customer_id", F.col("order_day").alias("order_date"),
                         F.when(F.col("order_day").isNotNull(), F.col("tier_at_order"))
                         .alias("tier_at_order"), "tier_now")
