"""Filling in missing shipping estimates changes nothing else, and nothing twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from depotline.plans.backfill import backfill_shipping
from depotline.plans.publish import ServingStore, bronze_tables, publish


def test_only_missing_values_are_written_and_only_once(spark, odd, tmp_path):
    store = ServingStore(spark, str(tmp_path), parts=3)
    store.ensure()
    publish(spark, store, bronze_tables(spark, odd))
    rows = lambda name, key: {row[key]: row for row in store.table(name).collect()}
    customers, orders = rows("customers", "customer_id"), rows("orders", "order_id")
    marks = store.state().select("dataset_name", "last_ingest_timestamp").collect()
    got = {row.order_id: row for row in backfill_shipping(store).collect()}
    assert got.keys() == {key for key, row in orders.items() if row.warehouse_id is None}
    new_customers, new_orders = rows("customers", "customer_id"), rows("orders", "order_id")
    for key, row in orders.items():
        if row.warehouse_id is not None or got[key].warehouse_id is None:
            assert new_orders[key] == row
        else:
            assert new_orders[key].warehouse_id == got[key].warehouse_id
            assert new_orders[key].status == row.status and new_orders[key].quantity == row.quantity
    assert all(new_customers[key] == row for key, row in customers.items()
               if row.latitude is not None and row.longitude is not None)
    assert new_customers.keys() == customers.keys() and new_orders.keys() == orders.keys()
    assert store.state().select("dataset_name", "last_ingest_timestamp").collect() == marks
    assert backfill_shipping(store).where(F.col("warehouse_id").isNotNull()).count() == 0
    assert rows("customers", "customer_id") == new_customers and rows("orders", "order_id") == new_orders
