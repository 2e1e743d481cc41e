"""Generated rows against the recorded sample rows and the shipping rules."""

from datetime import datetime, timezone

from decimal import Decimal

from depotline.sources import generate


def test_customers(spark):
    rows = {r.customer_id: r for r in generate.customers(spark).collect()}
    first, last = rows[1001], rows[1020]
    assert (first.first_name, first.last_name, first.email, first.phone, first.address,
            first.registration_date, first.customer_tier) == (
        "John", "Smith", "john.smith@gmail.com", "(555) 100-1000", "100 Main St, New York, NY 10001",
        "2024-01-01", "Bronze")
    assert (last.first_name, last.last_name, last.email, last.phone, last.address,
            last.registration_date, last.customer_tier) == (
        "David", "Miller", "david.miller@hotmail.com", "(574) 119-1019", "119 Main St, Phoenix, AZ 10020",
        "2024-08-20", "Platinum")


def test_products(spark):
    rows = {r.product_id: r for r in generate.products(spark).collect()}
    assert (rows[2001].category, rows[2001].price, rows[2001].stock_quantity, rows[2001].brand,
            rows[2001].rating) == ("Electronics", "$19.99", 50, "BrandA", "3.0")
    assert (rows[2020].category, rows[2020].price, rows[2020].stock_quantity, rows[2020].brand,
            rows[2020].rating) == ("Clothing", "$314.49", 240, "BrandT", "4.9")
    big = generate.products(spark, 70).where("product_id = 2065").first()
    assert big.price == "$1011.99"


def test_orders_and_revenue(spark):
    from pyspark.sql import functions as F
    from depotline.functions.money import parse_money
    df = generate.orders(spark)
    rows = {r.order_id: r for r in df.collect()}
    assert (rows[3001].customer_id, rows[3001].product_id, rows[3001].order_date, rows[3001].quantity,
            rows[3001].total_amount, rows[3001].status) == (1001, 2001, "2024-01-01", 1, "$25.99", "Pending")
    o = rows[3030]
    assert (o.customer_id, o.product_id, o.order_date, o.quantity, o.total_amount, o.status,
            o.shipping_address) == (1010, 2010, "2024-06-02", 5, "$395.74", "Cancelled",
                                    "229 Oak Ave, Phoenix, AZ 20030")
    for k in range(30):
        r = rows[3001 + k]
        assert r.warehouse_id == 4001 + (k % 20) % 5
        assert r.estimated_transit_days == 1
    total = df.agg(F.sum(parse_money(F.col("total_amount")))).first()[0]
    assert total == Decimal("6325.95")
    statuses = df.groupBy("status").count().collect()
    assert {r["count"] for r in statuses} == {6}


def test_warehouses_cycle_and_unknown_name(spark):
    import pytest
    rows = generate.warehouses(spark, 7).collect()
    assert [r.warehouse_id for r in rows] == [4001, 4002, 4003, 4004, 4005, 4001, 4002]
    assert rows[0].postal_code == "07094"
    with pytest.raises(ValueError):
        generate.generate(spark, "suppliers", 3)


def test_generate_and_land(spark, tmp_path):
    summary = {r.dataset: (r.rows, r.written) for r in generate.generate_and_land(
        spark, str(tmp_path), datetime(2024, 5, 6, 7, 8, tzinfo=timezone.utc)).collect()}
    assert summary == {"customers": (20, True), "products": (20, True), "warehouses": (5, True),
                       "orders": (30, True)}
    landed = spark.read.json(str(tmp_path / "orders" / "2024" / "05" / "06" / "orders_20240506_0708"))
    assert landed.count() == 30


def test_empty_dataset_lands_nothing(spark, tmp_path):
    summary = generate.generate_and_land(spark, str(tmp_path), datetime(2024, 5, 6, 7, 8, tzinfo=timezone.utc),
                                         counts={"orders": 0, "products": 2})
    rows = {r.dataset: (r.rows, r.written) for r in summary.collect()}
    assert rows == {"orders": (0, True), "products": (2, True)}
    assert not (tmp_path / "orders").exists()
    assert (tmp_path / "products").exists()
