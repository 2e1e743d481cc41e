"""Searches through the index of text pieces find the rows of a full scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from depotline.plans import publish
from depotline.plans.publish import ServingStore, bronze_tables

TERMS = ["a", "an", "son", "ANNA", "sm_th", "a%n", "%", "_", "é", "@", "\\", "pro", "zq", "no such text", "ann.%@"]


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    store = ServingStore(spark, str(tmp_path_factory.mktemp("store")), parts=5)
    store.ensure()
    assert store.search("customers", "an").count() == 0
    publish.publish(spark, store, bronze_tables(spark, odd))
    return store


def test_a_rare_text_is_sought_in_its_part_alone_and_follows_a_publish(spark, sf0001, tmp_path):
    store = ServingStore(spark, str(tmp_path), parts=7)
    store.ensure()
    bronze = bronze_tables(spark, sf0001)
    publish.publish(spark, store, bronze)
    key = store.table("customers").agg(F.min("customer_id")).first()[0]
    later = (F.col("_ingest_timestamp") + F.expr("interval 400 days")).alias("_ingest_timestamp")
    renamed = bronze["customers"].where(F.col("customer_id") == key).limit(1)
    renamed = renamed.select(*[later if name == "_ingest_timestamp" else F.lit("Quxzwick").alias(name) if name == "last_name"
                               else name for name in renamed.columns])
    assert store.search("customers", "uxzw").count() == 0
    publish.publish(spark, store, bronze | {"customers": renamed})
    found = store.search("customers", "UXzw")
    assert [row.customer_id for row in found.collect()] == [key]
    everywhere = spark.read.parquet(f"{tmp_path}/tables/customers").select("part").distinct().count()
    assert everywhere > 1 and len({file.split("part=")[1].split("/")[0] for file in found.inputFiles()}) == 1
