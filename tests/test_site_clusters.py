"""k-means from given centers, against a small worked example."""

from __future__ import annotations

from depotline.operators.kmeans import kmeans


def test_ties_go_to_the_lower_center_and_lonely_centers_stay(spark):
    points = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (1.0, 0.0), (9.0, 0.0)], "x double, y double").repartition(3)
    # The point at 1 lies as near to center 5 as to center 3; center 8 is near to none.
    found, rounds = kmeans(points, [(5, 2.0, 0.0), (3, 0.0, 0.0), (8, 0.0, 90.0), (9, 9.0, 0.0)])
    assert found == [(5, 2.0, 0.0, 1), (3, 0.5, 0.0, 2), (8, 0.0, 90.0, 0), (9, 9.0, 0.0, 1)]
    assert rounds == 2


def test_only_sums_per_center_are_shuffled(spark, monkeypatch):
    plans, collect = [], spark.range(1).__class__.collect
    monkeypatch.setattr(spark.range(1).__class__, "collect",
                        lambda df: plans.append(df._jdf.queryExecution().toString()) or collect(df))
    kmeans(spark.createDataFrame([(0.0, 0.0)], "x double, y double"), [(1, 0.0, 0.0)])
    assert plans and all("MapInPandas" in plan for plan in plans)
