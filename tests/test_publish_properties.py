"""Publishing in steps equals publishing at once; distance is symmetric."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotline.functions.geo import haversine_miles
from depotline.plans.publish import ServingStore, bootstrap_store, bronze_tables, publish
from depotline.schema import PUBLISH_ORDER


def _rows(store, name):
    return sorted(tuple(r) for r in store.table(name).collect())


def test_incremental_publish_equals_full_publish(spark, sf001, tmp_path):
    stepwise = ServingStore(spark, str(tmp_path / "stepwise"))
    bootstrap_store(spark, stepwise, sf001)
    publish(spark, stepwise, bronze_tables(spark, sf001))
    at_once = ServingStore(spark, str(tmp_path / "at_once"))
    at_once.ensure()
    publish(spark, at_once, bronze_tables(spark, sf001))
    for name in PUBLISH_ORDER:
        assert _rows(stepwise, name) == _rows(at_once, name), name
    marks = {r.dataset_name: r.last_ingest_timestamp for r in stepwise.state().collect()}
    again = {r.dataset_name: r for r in publish(spark, stepwise, bronze_tables(spark, sf001)).collect()}
    assert all(again[n].rows_published == 0 and again[n].last_ingest_timestamp == marks[n]
               for n in PUBLISH_ORDER)


points = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(points, points), min_size=1, max_size=30))
def test_distance_is_symmetric(spark, pairs):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1]) for a, b in pairs], "la double, oa double, lb double, ob double")
    rows = df.select(haversine_miles(F.col("la"), F.col("oa"), F.col("lb"), F.col("ob")).alias("ab"),
                     haversine_miles(F.col("lb"), F.col("ob"), F.col("la"), F.col("oa")).alias("ba"),
                     haversine_miles(F.col("la"), F.col("oa"), F.col("la"), F.col("oa")).alias("aa")).collect()
    for r in rows:
        assert abs(r.ab - r.ba) <= 1e-9 * max(1.0, r.ab)
        assert r.aa == 0.0
