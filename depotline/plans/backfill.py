"""Shipping estimates for orders from before these were kept.

An order without a warehouse gets the one nearest to its customer.  Customers without
coordinates are placed at the mean position of the customers in the same city, which is
read from the end of their address.  Both are written back to the serving tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.calendar import iso_date
from depotline.operators.joins import dimension_join, hot_keys, salted_join
from depotline.plans.publish import ServingStore, bronze_tables, publish
from depotline.plans.shipping import customer_shipping
from depotline.session import checkpoint_dir, fresh_work_dir

#: City, state and five-digit code at the end of an address.
PLACE = r", ([^,]+, [A-Za-z]{2}) [0-9]{5}\s*\z"


def located_customers(customers: DataFrame) -> DataFrame:
    """``customers`` with ``located_by``: "coordinates", "city" where both coordinates now
    are the mean of the city's located customers, or null where nothing is known."""
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = F.regexp_extract("address", PLACE, 1)
    mean = lambda name: (F.sum(F.col(name).cast("decimal(20,10)")).cast("double") / F.count(name)).alias(f"_{name}")
    # One row per city, so a large one is a single row of the join as well.
    cities = (customers.where(known & (place != "")).groupBy(place.alias("_place"))
              .agg(mean("latitude"), mean("longitude")))
    lacking = dimension_join(customers.where(~known).withColumn("_place", place), cities, "_place")
    own = [F.col(name).cast("double").alias(name) if name in ("latitude", "longitude") else F.col(name)
           for name in customers.columns]
    filled = [F.coalesce(f"_{name}", F.col(name).cast("double")).alias(name) if name in ("latitude", "longitude")
              else F.col(name) for name in customers.columns]
    return (customers.where(known).select(*own, F.lit("coordinates").alias("located_by"))
            .unionByName(lacking.select(*filled, F.when(F.col("_latitude").isNotNull(), "city").alias("located_by"))))


def backfill_shipping(store: ServingStore) -> DataFrame:
    """Fill in the orders without a warehouse and the customers without coordinates, in one
    commit, and return what each of these orders got.  A second run changes no row."""
    checkpoint_dir(store.spark)
    customers, orders = store.table("customers"), store.table("orders")
    located = located_customers(customers).checkpoint()
    shipping = customer_shipping(located.where("located_by is not null"), store.table("warehouses")).join(
        located.select("customer_id", "located_by"), "customer_id").where("nearest_warehouse_id is not null")
    lacking = orders.where("warehouse_id is null")
    found = salted_join(lacking.select("order_id", "customer_id", "order_date"),
                        shipping.select("customer_id", "nearest_warehouse_id", "transit_days", "located_by"),
                        "customer_id", hot=hot_keys(lacking, "customer_id"), salt_by=["order_id"])
    filled = found.select(
        "order_id", F.col("nearest_warehouse_id").alias("warehouse_id"),
        F.col("transit_days").alias("estimated_transit_days"),
        F.date_add(iso_date(F.col("order_date").cast("string")), F.col("transit_days")).alias("estimated_delivery_date"),
        "located_by").checkpoint()
    given = ["warehouse_id", "estimated_transit_days", "estimated_delivery_date"]
    new_orders = lacking.drop(*given).join(filled.where("warehouse_id is not null").drop("located_by"), "order_id")
    typed = lambda rows, like: rows.select(*[F.col(field.name).cast(field.dataType) for field in like.schema])
    store.correct({"customers": typed(located.where("located_by = 'city'"), customers),
                   "orders": typed(new_orders, orders)})
    return filled


def backfill_order_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the whole history, then give orders without a warehouse what they lack."""
    store = ServingStore(spark, fresh_work_dir(spark, "serving"))
    store.ensure()
    publish(spark, store, bronze_tables(spark, tables_dir))
    return backfill_shipping(store)
