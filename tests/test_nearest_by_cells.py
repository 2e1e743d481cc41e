"""The search by cells finds the same sites as a scan of all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from depotline.functions.geo import EARTH_RADIUS_MILES
from depotline.operators.nearest import nearest_site, sites_array, with_nearest

POINTS = "customer_id long, latitude double, longitude double"
SITES = "warehouse_id long, lat double, lon double"


def test_same_sites_as_a_full_scan(spark):
    draw = np.random.default_rng(3)
    # Made-up places: all of Earth, one crowded town, both poles, both sides of the date line.
    corners = [(90.0, 0.0), (-90.0, 50.0), (89.99, -170.0), (0.0, 180.0), (0.0, -180.0), (10.0, 179.999), (10.0, -179.999)]
    spread = [(float(np.degrees(np.arcsin(draw.uniform(-1, 1)))), float(draw.uniform(-180, 180))) for _ in range(700)]
    town = [(40.0 + float(draw.normal(0, .05)), -100.0 + float(draw.normal(0, .05))) for _ in range(300)]
    sites = spark.createDataFrame([(number, *place) for number, place in enumerate(corners + spread[:300] + town[:150] + town[:20])], SITES)
    places = [*corners, *spread[250:], *town[100:], (-89.5, 10.0), (None, 5.0), (5.0, None)]
    points = spark.createDataFrame([(number, *place) for number, place in enumerate(places)], POINTS)
    found = {row.customer_id: row.nearest for row in with_nearest(points, sites, scanned_sites=10).collect()}
    scanned = points.select("*", sites_array(sites).alias("all")).select(
        "customer_id", nearest_site(F.col("latitude"), F.col("longitude"), F.col("all")).alias("nearest"))
    assert found == {row.customer_id: row.nearest for row in scanned.collect()}
    assert len(found) == len(places)


def test_a_hundred_thousand_sites(spark):
    place = lambda seed: [F.degrees(F.asin(F.rand(seed) * 2 - 1)), F.rand(seed + 1) * 360 - 180]
    sites = spark.range(100_000).select(F.col("id"), *place(1)).toDF("warehouse_id", "lat", "lon").persist()
    points = spark.range(2_000).select(F.col("id"), *place(1000)).toDF("customer_id", "latitude", "longitude").persist()
    found = with_nearest(points, sites).select("latitude", "longitude", "nearest.*").toPandas()
    rows = sites.toPandas()

    def in_space(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)

    closeness = in_space(found.latitude, found.longitude) @ in_space(rows.lat, rows.lon).T
    assert (rows.warehouse_id.to_numpy()[closeness.argmax(axis=1)] == found.warehouse_id).all()
    assert np.allclose(np.arccos(np.minimum(closeness.max(axis=1), 1)) * EARTH_RADIUS_MILES, found.miles, atol=1e-3)
    sites.unpersist()
    points.unpersist()
