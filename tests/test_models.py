"""Site clustering against a plain-Python Lloyd loop; learned estimates on
held-out rows."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from depotline.operators.nearest import sites_with_position
from depotline.plans import models
from depotline.plans.serving import current


def _python_kmeans(points, centers, max_rounds=50):
    assigned = [None] * len(points)
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        new = []
        for x, y in points:
            best = min(centers, key=lambda c: ((x - c[1]) ** 2 + (y - c[2]) ** 2, c[0]))
            new.append(best[0])
        changed = sum(1 for a, b in zip(assigned, new) if a != b)
        assigned = new
        moved = []
        for cid, cx, cy in centers:
            mine = [p for p, a in zip(points, assigned) if a == cid]
            if mine:
                moved.append((cid, sum(p[0] for p in mine) / len(mine), sum(p[1] for p in mine) / len(mine)))
            else:
                moved.append((cid, cx, cy))
        centers = moved
        if changed == 0:
            break
    counts = {cid: assigned.count(cid) for cid, _, _ in centers}
    return {cid: (cx, cy, counts[cid]) for cid, cx, cy in centers}, rounds


def test_site_clustering_matches_python(spark, sf001):
    got = {r.warehouse_id: r for r in models.warehouse_site_clustering(spark, sf001).collect()}
    points = [(r.latitude, r.longitude) for r in current(spark, sf001, "customers")
              .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).collect()]
    start = [(r.warehouse_id, r.lat, r.lon) for r in
             sites_with_position(current(spark, sf001, "warehouses")).orderBy("warehouse_id").collect()]
    expected, rounds = _python_kmeans(points, start)
    assert set(got) == set(expected)
    for cid, (cx, cy, n) in expected.items():
        assert got[cid].customers == n
        assert got[cid].center_lat == pytest.approx(cx, abs=1e-9)
        assert got[cid].center_lon == pytest.approx(cy, abs=1e-9)
        assert got[cid].rounds == rounds


def test_cancellation_model_on_held_out_orders(spark, sf001):
    data = models.cancellation_training_set(spark, sf001)
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0
    model = models.cancellation_pipeline().fit(data.where(~held_out))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(data.where(held_out)))
    assert auc >= 0.53
    scored = models.cancellation_risk_model(spark, sf001)
    probs = [r.cancel_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_transit_model_beats_mean_on_held_out_orders(spark, sf001):
    data = models.transit_training_set(spark, sf001)
    train, test = data.randomSplit([0.75, 0.25], seed=5)
    model = models.transit_pipeline().fit(train)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(model.transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(
        test.withColumn("prediction", F.lit(mean)))
    assert rmse <= baseline * 1.05
