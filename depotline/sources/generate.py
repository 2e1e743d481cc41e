"""Row generators for customers, products, warehouses and orders.

Every value is a pure function of the row index ``i`` (0-based), computed as a
column expression over ``spark.range(n)``: a million rows need no memory on the
Spark driver and generation is exactly repeatable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.geo import base_transit_days, tier_transit_days
from depotline.operators.nearest import nearest_site
from depotline.sources.files import land_json

# Value pools indexed by the generators (order matters).
FIRST_NAMES = ["John", "Jane", "Michael", "Sarah", "David", "Emily", "Robert", "Jessica",
               "William", "Ashley", "James", "Amanda", "Christopher", "Jennifer", "Daniel"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis",
              "Rodriguez", "Martinez", "Hernandez", "Lopez", "Gonzalez"]
EMAIL_DOMAINS = ["gmail.com", "yahoo.com", "outlook.com", "hotmail.com"]
TIERS = ["Bronze", "Silver", "Gold", "Platinum"]
CATEGORIES = ["Electronics", "Clothing", "Home & Garden", "Books", "Sports", "Beauty"]
STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]
DESCRIPTION = "High-quality product with advanced features and excellent performance"

# Metro areas (name, latitude, longitude) that customers and orders are placed in.
METROS = [
    ("New York, NY", 40.7128, -74.0060),
    ("Los Angeles, CA", 34.0522, -118.2437),
    ("Chicago, IL", 41.8781, -87.6298),
    ("Houston, TX", 29.7604, -95.3698),
    ("Phoenix, AZ", 33.4484, -112.0740),
]

# Seed warehouse sites (id, name, city, state, postal code, latitude, longitude).
SEED_WAREHOUSES = [
    (4001, "Northeast Fulfillment Center", "Secaucus", "NJ", "07094", 40.7895, -74.0565),
    (4002, "Pacific Distribution Center", "Los Angeles", "CA", "90001", 34.0522, -118.2437),
    (4003, "Central Logistics Hub", "Chicago", "IL", "60607", 41.8781, -87.6298),
    (4004, "Gulf Coast Warehouse", "Houston", "TX", "77002", 29.7604, -95.3698),
    (4005, "Southwest Sort Facility", "Phoenix", "AZ", "85003", 33.4484, -112.0740),
]

DEFAULT_COUNTS = {"customers": 20, "products": 20, "warehouses": 5, "orders": 30}


def _pick(pool: list, index: Column) -> Column:
    """``pool[index]`` for a 0-based index column."""
    return F.element_at(F.array(*[F.lit(v) for v in pool]), (index + 1).cast("int"))


def _day(i: Column) -> Column:
    """2024-(1 + i % 12)-(1 + i % 28)."""
    return F.make_date(F.lit(2024), (i % 12 + 1).cast("int"), (i % 28 + 1).cast("int"))


def _metro(k: Column, field: int) -> Column:
    return _pick([m[field] for m in METROS], k % len(METROS))


def _money(value: Column) -> Column:
    return F.concat(F.lit("$"), value.cast("decimal(20,2)").cast("string"))


def customers(spark: SparkSession, n: int = DEFAULT_COUNTS["customers"]) -> DataFrame:
    i = F.col("id")
    first, last = _pick(FIRST_NAMES, i % 15), _pick(LAST_NAMES, i % 13)
    return spark.range(n).select(
        (i + 1001).alias("customer_id"), first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@"), _pick(EMAIL_DOMAINS, i % 4))).alias("email"),
        F.format_string("(%d) %d-%d", (i % 400 + 555).cast("int"), (i % 800 + 100).cast("int"),
                        (i % 9000 + 1000).cast("int")).alias("phone"),
        F.format_string("%d Main St, %s %d", (i + 100).cast("int"), _metro(i, 0), (i + 10001).cast("int"))
        .alias("address"),
        _metro(i, 1).alias("latitude"), _metro(i, 2).alias("longitude"),
        F.date_format(_day(i), "yyyy-MM-dd").alias("registration_date"),
        _pick(TIERS, i % 4).alias("customer_tier"))


def products(spark: SparkSession, n: int = DEFAULT_COUNTS["products"]) -> DataFrame:
    i = F.col("id")
    price = F.lit(19.99).cast("decimal(10,2)") + i.cast("decimal(20,0)") * F.lit(15.50).cast("decimal(10,2)")
    rating = F.lit(3.0).cast("decimal(3,1)") + (i % 21).cast("decimal(3,0)") * F.lit(0.1).cast("decimal(2,1)")
    return spark.range(n).select(
        (i + 2001).alias("product_id"), F.concat(F.lit("Premium Product "), (i + 1).cast("string"))
        .alias("product_name"),
        _pick(CATEGORIES, i % 6).alias("category"), _money(price).alias("price"),
        F.lit(DESCRIPTION).alias("description"), ((i * 10) % 450 + 50).cast("int").alias("stock_quantity"),
        F.concat(F.lit("Brand"), F.char((i % 26 + 65).cast("long"))).alias("brand"),
        rating.cast("decimal(3,1)").cast("string").alias("rating"))


def warehouses(spark: SparkSession, n: int = DEFAULT_COUNTS["warehouses"]) -> DataFrame:
    """The seed sites, cycled to ``n`` rows (ids repeat beyond the seed count)."""
    k = F.col("id") % len(SEED_WAREHOUSES)
    names = ["warehouse_id", "name", "city", "state", "postal_code", "latitude", "longitude"]
    return spark.range(n).select(*[_pick([w[pos] for w in SEED_WAREHOUSES], k).alias(name)
                                   for pos, name in enumerate(names)])


def orders(spark: SparkSession, n: int = DEFAULT_COUNTS["orders"], n_customers: int = 20,
           n_products: int = 20) -> DataFrame:
    """Orders with valid customer and product keys; the shipping columns come
    from the customer's metro: nearest seed site, tier-adjusted days, delivery date."""
    i = F.col("id")
    c = i % n_customers
    total = F.lit(25.99).cast("decimal(10,2)") + i.cast("decimal(20,0)") * F.lit(12.75).cast("decimal(10,2)")
    sites = F.array(*[F.struct(F.lit(w[0]).cast("long").alias("warehouse_id"), F.lit(w[5]).alias("lat"),
                               F.lit(w[6]).alias("lon")) for w in SEED_WAREHOUSES])
    best = nearest_site(_metro(c, 1), _metro(c, 2), sites)
    days = tier_transit_days(base_transit_days(best["miles"]), _pick(TIERS, c % 4))
    return spark.range(n).select(
        (i + 3001).alias("order_id"), (c + 1001).alias("customer_id"), (i % n_products + 2001).alias("product_id"),
        F.date_format(_day(i), "yyyy-MM-dd").alias("order_date"), (i % 5 + 1).cast("int").alias("quantity"),
        _money(total).alias("total_amount"), _pick(STATUSES, i % 5).alias("status"),
        F.format_string("%d Oak Ave, %s %d", (i + 200).cast("int"), _metro(c, 0), (i + 20001).cast("int"))
        .alias("shipping_address"),
        best["warehouse_id"].alias("warehouse_id"), days.alias("estimated_transit_days"),
        F.date_format(F.date_add(_day(i), days), "yyyy-MM-dd").alias("estimated_delivery_date"))


GENERATORS = {"customers": customers, "products": products, "warehouses": warehouses, "orders": orders}


def generate(spark: SparkSession, dataset: str, n: int) -> DataFrame:
    if dataset not in GENERATORS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {sorted(GENERATORS)}")
    return GENERATORS[dataset](spark, n)


def generate_and_land(spark: SparkSession, landing_root: str, run_time: datetime,
                      counts: dict[str, int] | None = None) -> DataFrame:
    """Generate every dataset and land it as JSON Lines under its dated folder.

    A failed write does not stop the others.  Returns one row per dataset: rows
    written, whether the write succeeded, and otherwise why not.
    """
    counts = counts or DEFAULT_COUNTS
    summary = []
    for dataset, n in counts.items():
        try:
            if n:
                land_json(generate(spark, dataset, n), landing_root, dataset, run_time, known_non_empty=True)
            summary.append((dataset, n, True, None))
        except Exception as failure:
            summary.append((dataset, 0, False, f"{type(failure).__name__}: {failure}"[:1000]))
    return spark.createDataFrame(summary, "dataset string, rows long, written boolean, problem string")
