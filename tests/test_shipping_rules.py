"""Great-circle distance, nearest warehouse, transit-day bands and dates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from depotline.functions.geo import base_transit_days, tier_transit_days
from depotline.plans.shipping import customer_shipping

# Five reference warehouse sites (id, name, latitude, longitude).
SITES = [
    (4001, "Northeast Fulfillment Center", 40.7895, -74.0565),
    (4002, "Pacific Distribution Center", 34.0522, -118.2437),
    (4003, "Central Logistics Hub", 41.8781, -87.6298),
    (4004, "Gulf Coast Warehouse", 29.7604, -95.3698),
    (4005, "Southwest Sort Facility", 33.4484, -112.0740),
]

# Points, expected nearest site, miles, base days and premium days.
POINTS = [
    ("New York", 40.7128, -74.0060, 4001, 5.9221, 1, 1),
    ("Denver", 39.7392, -104.9903, 4005, 585.5472, 2, 1),
    ("Seattle", 47.6062, -122.3321, 4002, 960.2191, 3, 2),
    ("Miami", 25.7617, -80.1918, 4004, 967.3580, 3, 2),
    ("Honolulu", 21.3069, -157.8583, 4002, 2560.0339, 6, 5),
    ("London", 51.5074, -0.1278, 4001, 3459.9566, 7, 6),
]


@pytest.fixture(scope="module")
def warehouses(spark):
    return spark.createDataFrame([(i, n, la, lo) for i, n, la, lo in SITES],
                                 "warehouse_id long, name string, latitude double, longitude double")


def test_nearest_sites(spark, warehouses):
    rows = [(k, name, lat, lon, "Bronze") for k, (name, lat, lon, *_rest) in enumerate(POINTS)]
    rows.append((99, "Unknown", None, None, "Gold"))
    customers = spark.createDataFrame(rows, "customer_id long, name string, latitude double, "
                                            "longitude double, customer_tier string")
    got = {r.customer_id: r for r in customer_shipping(customers, warehouses).collect()}
    for k, (_, _, _, site, miles, base, _) in enumerate(POINTS):
        assert got[k].nearest_warehouse_id == site
        assert got[k].distance_miles == pytest.approx(miles, abs=5e-5)
        assert got[k].base_days == base
    assert got[99].nearest_warehouse_id is None and got[99].distance_miles is None
    assert got[99].transit_days is None


def test_premium_days(spark, warehouses):
    rows = [(k, lat, lon, "Platinum") for k, (_, lat, lon, *_r) in enumerate(POINTS)]
    customers = spark.createDataFrame(rows, "customer_id long, latitude double, longitude double, "
                                            "customer_tier string")
    got = {r.customer_id: r.transit_days for r in customer_shipping(customers, warehouses).collect()}
    assert [got[k] for k in range(len(POINTS))] == [p[6] for p in POINTS]


def test_bands_and_tiers(spark):
    miles = [0.0, 449.99, 450.0, 2699.99, 2700.0, None]
    df = spark.createDataFrame([(m,) for m in miles], "m double")
    assert [r[0] for r in df.select(base_transit_days(F.col("m"))).collect()] == [1, 1, 2, 6, 7, None]
    tiers = ["Gold", " Gold\t", "gold", "", None, "Platinum", "Silver"]
    df = spark.createDataFrame([(t,) for t in tiers], "t string")
    got = [r[0] for r in df.select(tier_transit_days(F.lit(3), F.col("t"))).collect()]
    assert got == [2, 2, 3, 3, 3, 2, 3]
    assert df.select(tier_transit_days(F.lit(1), F.lit("Gold"))).first()[0] == 1


def test_shared_position_goes_to_lower_id(spark):
    sites = spark.createDataFrame([(4010, 30.0, -90.0), (4009, 30.0, -90.0)],
                                  "warehouse_id long, latitude double, longitude double")
    customers = spark.createDataFrame([(1, 31.0, -91.0, None)],
                                      "customer_id long, latitude double, longitude double, customer_tier string")
    assert customer_shipping(customers, sites).first().nearest_warehouse_id == 4009


def test_calendar_days(spark):
    df = spark.createDataFrame([(date(2024, 2, 28), 2), (date(2024, 12, 28), 7)], "d date, n int")
    assert [r[0] for r in df.select(F.date_add("d", F.col("n"))).collect()] == [date(2024, 3, 1), date(2025, 1, 4)]


def test_more_than_ten_thousand_sites(spark):
    sites = spark.range(12_000).select(F.col("id").alias("warehouse_id"), (F.col("id") / 200.0).alias("latitude"),
                                       F.lit(10.0).alias("longitude"))
    customers = spark.createDataFrame([(1, "Gold", 30.0, 10.0), (2, None, None, 1.0)],
                                      "customer_id long, customer_tier string, latitude double, longitude double")
    found = {row.customer_id: row.nearest_warehouse_id for row in customer_shipping(customers, sites).collect()}
    assert found == {1: 6000, 2: None}
