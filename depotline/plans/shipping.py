"""Shipping estimates: nearest warehouse, distance, transit days, delivery date.

Everything that depends only on the customer (nearest site, distance, days) is
computed once per customer.  Order-level figures either join orders to that
per-customer table with ``salted_join`` (the orders of a house account are
spread over many tasks) or aggregate orders per customer first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.calendar import iso_date, utc_date
from depotline.functions.geo import base_transit_days, haversine_miles, tier_transit_days
from depotline.functions.money import parse_money
from depotline.operators.current import current_rows
from depotline.operators.joins import hot_keys, salted_join
from depotline.operators.nearest import nearest_site, sites_array, sites_with_position, with_nearest
from depotline.plans.serving import current
from depotline.sources.tables import read_bronze


def customer_shipping(customers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per customer: nearest site, miles, base days and tier-adjusted days."""
    positions = customers.select("customer_id", "customer_tier", "latitude", "longitude")
    return (with_nearest(positions, sites_with_position(warehouses))
            .select("customer_id", "customer_tier",
                    F.col("nearest.warehouse_id").alias("nearest_warehouse_id"),
                    F.col("nearest.miles").alias("distance_miles"))
            .withColumn("base_days", base_transit_days(F.col("distance_miles")))
            .withColumn("transit_days", tier_transit_days(F.col("base_days"), F.col("customer_tier"))))


def _hot_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a large share of the order history (house accounts)."""
    return hot_keys(read_bronze(spark, tables_dir, "orders"), "customer_id")


def _customer_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_shipping(current(spark, tables_dir, "customers"),
                             current(spark, tables_dir, "warehouses"))


def enrich_orders_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order with its customer's nearest warehouse, the distance,
    tier-adjusted transit days and the estimated delivery date."""
    orders = current(spark, tables_dir, "orders").select("order_id", "customer_id", "order_date")
    per_customer = _customer_shipping(spark, tables_dir).select(
        "customer_id", "nearest_warehouse_id", "distance_miles", "transit_days")
    joined = salted_join(orders, per_customer, "customer_id", "left",
                         hot=_hot_customers(spark, tables_dir), salt_by=["order_id"])
    delivery = F.date_add(iso_date(F.col("order_date")), F.col("transit_days"))
    return joined.select(
        "order_id", "customer_id", F.col("nearest_warehouse_id").alias("warehouse_id"),
        "distance_miles", F.col("transit_days").alias("estimated_transit_days"),
        delivery.alias("estimated_delivery_date"))


def shipping_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles between every positioned customer and every positioned warehouse.

    The output is customers × sites by definition; the bounded site array is
    exploded per customer instead of joining the two tables.
    """
    customers = current(spark, tables_dir, "customers").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sites = sites_array(sites_with_position(current(spark, tables_dir, "warehouses")))
    pairs = customers.select("customer_id", F.col("latitude").cast("double").alias("lat"),
                             F.col("longitude").cast("double").alias("lon"),
                             F.explode(sites).alias("w"))
    return pairs.select("customer_id", F.col("w.warehouse_id").alias("warehouse_id"),
                        haversine_miles(F.col("lat"), F.col("lon"), F.col("w.lat"), F.col("w.lon"))
                        .alias("distance_miles"))


def _orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = current(spark, tables_dir, "orders")
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(parse_money(F.col("total_amount"))).alias("revenue"))


def _assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders aggregated per customer, with the customer's nearest site and days
    (null for missing customers or positions)."""
    per_customer = _orders_per_customer(spark, tables_dir)
    shipping = _customer_shipping(spark, tables_dir)
    return per_customer.join(shipping, "customer_id", "left")


def warehouse_shipping_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nearest warehouse (null: unassigned): orders, revenue and transit days."""
    assigned = _assigned(spark, tables_dir)
    days = F.col("transit_days")
    return (assigned.groupBy(F.col("nearest_warehouse_id").alias("warehouse_id"))
            .agg(F.sum("orders").alias("orders"),
                 F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
                 F.sum(days.cast("long") * F.col("orders")).alias("total_days"),
                 F.min(days).cast("int").alias("min_days"),
                 F.max(days).cast("int").alias("max_days")))


def warehouse_load_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current orders each warehouse is nearest to, in whole percent."""
    per_site = (_assigned(spark, tables_dir)
                .groupBy(F.col("nearest_warehouse_id").alias("warehouse_id"))
                .agg(F.sum("orders").alias("orders")))
    total = current(spark, tables_dir, "orders").select(F.count(F.lit(1))).scalar()
    share = F.floor(F.col("orders").cast("double") / F.greatest(total, F.lit(1)).cast("double")
                    * 100.0 + 0.5)
    return per_site.select("warehouse_id", "orders", share.cast("int").alias("share_pct"))


def distance_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers per base transit-day band of the nearest-site distance."""
    shipping = _customer_shipping(spark, tables_dir)
    return (shipping.groupBy(F.col("base_days").alias("base_days"))
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("distance_miles").alias("avg_miles")))


def shipping_estimate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose stored warehouse or transit days differ from the
    nearest-warehouse recomputation."""
    orders = current(spark, tables_dir, "orders").select(
        "order_id", "customer_id", F.col("warehouse_id").alias("stored_warehouse_id"),
        F.col("estimated_transit_days").cast("int").alias("stored_days"))
    per_customer = _customer_shipping(spark, tables_dir).select(
        "customer_id", F.col("nearest_warehouse_id").alias("computed_warehouse_id"),
        F.col("transit_days").alias("computed_days"))
    joined = salted_join(orders, per_customer, "customer_id", "left",
                         hot=_hot_customers(spark, tables_dir), salt_by=["order_id"])
    wh_differs = ~F.col("stored_warehouse_id").eqNullSafe(F.col("computed_warehouse_id"))
    days_differ = ~F.col("stored_days").eqNullSafe(F.col("computed_days"))
    reason = (F.when(wh_differs & days_differ, "both").when(wh_differs, "warehouse")
              .otherwise("days"))
    return (joined.where(wh_differs | days_differ)
            .select("order_id", "stored_warehouse_id", "computed_warehouse_id", "stored_days",
                    "computed_days", reason.alias("reason")))


def nearest_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current customer: the nearest positioned warehouse, the distance,
    the base transit days and the tier-adjusted days (null without a position)."""
    return _customer_shipping(spark, tables_dir).select(
        "customer_id", F.col("nearest_warehouse_id").alias("warehouse_id"), "distance_miles",
        "base_days", "transit_days")


def delivery_promise_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored warehouse: delivered orders, how many arrived after their
    estimated delivery date, and by how many days.

    An order counts once it has a Delivered version; it arrived on the UTC date
    of its first Delivered version, against the estimated delivery date of its
    current row.  The current row and the first delivery come from one
    aggregate over the history.
    """
    history = read_bronze(spark, tables_dir, "orders")
    first_delivered = F.min(F.when(F.col("status") == "Delivered", F.col("_ingest_timestamp")))
    orders = current_rows(history, "order_id", extra={"_delivered_at": first_delivered})
    dated = (orders.select(
        "warehouse_id", utc_date(F.col("_delivered_at")).alias("delivered_on"),
        iso_date(F.col("estimated_delivery_date")).alias("promised"))
        .where(F.col("delivered_on").isNotNull() & F.col("promised").isNotNull())
        .withColumn("days_late", F.datediff("delivered_on", "promised")))
    late = F.col("days_late") > 0
    return (dated.groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(late).alias("late_orders"),
                 F.avg(F.greatest(F.col("days_late"), F.lit(0))).alias("mean_days_late"),
                 F.max("days_late").cast("int").alias("max_days_late")))


def warehouse_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per positioned warehouse: the orders it is nearest to and, if it closed and the
    next nearest took over, how many would take longer and the days and miles added."""
    sites = sites_with_position(current(spark, tables_dir, "warehouses"))
    customers = (current(spark, tables_dir, "customers").where("latitude is not null and longitude is not null")
                 .select("customer_id", "customer_tier", "latitude", "longitude", sites_array(sites).alias("sites")))
    nearest = lambda among: nearest_site(F.col("latitude"), F.col("longitude"), among)
    days = lambda site: tier_transit_days(base_transit_days(site["miles"]), F.col("customer_tier"))
    moved = (customers.withColumn("own", nearest(F.col("sites")))
             .withColumn("next", nearest(F.filter("sites", lambda s: s["warehouse_id"] != F.col("own.warehouse_id"))))
             .select("customer_id", F.col("own.warehouse_id").alias("warehouse_id"),
                     (days(F.col("next")) - days(F.col("own"))).alias("more_days"),
                     (F.col("next.miles") - F.col("own.miles")).alias("more_miles")))
    placed = current(spark, tables_dir, "orders").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    impact = (placed.join(moved, "customer_id").groupBy("warehouse_id")
              .agg(F.sum("n").alias("orders"),
                   F.sum(F.when(F.col("more_days") > 0, F.col("n")).otherwise(0)).alias("slower_orders"),
                   F.sum(F.col("more_days") * F.col("n")).alias("extra_days"),
                   F.sum(F.col("more_miles") * F.col("n")).alias("extra_miles")))
    others = sites.select(F.count(F.lit(1)) > 1).scalar()
    known = lambda name: F.when(others, F.coalesce(F.col(name), F.lit(0))).alias(name)
    return (sites.select("warehouse_id").join(impact, "warehouse_id", "left")
            .select("warehouse_id", F.coalesce("orders", F.lit(0)).alias("orders"),
                    known("slower_orders"), known("extra_days"), known("extra_miles")))
