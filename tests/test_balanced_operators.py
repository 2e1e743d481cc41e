"""Skew-aware operators give the same rows as their plain forms."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from depotline.operators.joins import dimension_join, hot_keys, salted_join
from depotline.operators.sequence import previous_in_key


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark):
    # Made-up orders: key 7 holds most rows, some keys are null or unknown.
    facts = [(i, 7 if i % 3 else (None if i % 5 == 0 else i % 11)) for i in range(600)]
    fact = spark.createDataFrame(facts, "order_id long, customer_id long")
    dim = spark.createDataFrame([(k, f"t{k}") for k in range(10)], "customer_id long, tier string")
    hot = hot_keys(fact, "customer_id", min_share=0.2)
    assert [r.customer_id for r in hot.collect()] == [7]
    for how in ("left", "inner"):
        salted = salted_join(fact, dim, "customer_id", how, hot=hot, salt_by=["order_id"], salts=8)
        plain = fact.join(dim, "customer_id", how)
        assert sorted(map(tuple, salted.select("order_id", "customer_id", "tier").collect()), key=repr) == \
            sorted(map(tuple, plain.select("order_id", "customer_id", "tier").collect()), key=repr)
    settings_off = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                    "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings_off}
    try:
        for k, v in settings_off.items():
            spark.conf.set(k, v)
        joined = salted_join(fact, dim, "customer_id", "left", hot=hot, salt_by=["order_id"], salts=8)
        spread = (joined.where("customer_id = 7").select(F.spark_partition_id().alias("p"))
                  .distinct().count())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spread > 1


def test_dimension_join_broadcasts_small_dimensions(spark):
    fact = spark.createDataFrame([(1, 4001), (2, None), (3, 9999)], "order_id long, warehouse_id long")
    dim = spark.createDataFrame([(4001, "A")], "warehouse_id long, name string")
    out = dimension_join(fact, dim, "warehouse_id")
    assert sorted(tuple(r) for r in out.select("order_id", "name").collect()) == [(1, "A"), (2, None), (3, None)]
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


rows_strategy = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 200), st.sampled_from(["a", "b", None])),
                         min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, reverse=st.booleans())
def test_previous_in_key_matches_lag(spark, rows, reverse):
    base = datetime(2024, 1, 1)
    df = spark.createDataFrame([(k, base + timedelta(hours=h * 7), v) for k, h, v in rows],
                               "k long, ts timestamp, v string")
    got = previous_in_key(df, ["k"], "ts", ["v"], reverse=reverse)
    order = F.col("ts").desc() if reverse else F.col("ts").asc()
    w = Window.partitionBy("k").orderBy(order)
    want = df.withColumn("prev_ts", F.lag("ts").over(w)).withColumn("prev_v", F.lag("v").over(w))
    cols = ["k", "ts", "v", "prev_ts", "prev_v"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_dimension_join_falls_back_above_bound(spark):
    fact = spark.createDataFrame([(1, 4001), (2, None), (3, 9999)], "order_id long, warehouse_id long")
    dim = spark.createDataFrame([(4001, "A"), (4002, "B")], "warehouse_id long, name string")
    out = dimension_join(fact, dim, "warehouse_id", max_broadcast_rows=1,
                         hot=spark.createDataFrame([(4001,)], "warehouse_id long"))
    assert sorted(tuple(r) for r in out.select("order_id", "name").collect()) == [(1, "A"), (2, None), (3, None)]
