"""Sales figures over the serving orders: daily volume, rolling revenue,
revenue by warehouse, category and coupon, top customers and products,
per-customer value, cohorts and money cleaning.

Per-customer and per-product figures are aggregated before any join, so a key
with a large share of the orders (a house account, a best-selling product)
reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.calendar import year_month
from depotline.functions.money import format_money, is_canonical_money, money_parsed, parse_money
from depotline.plans.serving import current, current_orders_valued
from depotline.sources.tables import read_bronze

CANCELLED = "Cancelled"


def _units(quantity: str = "quantity") -> F.Column:
    return F.coalesce(F.sum(quantity), F.lit(0)).cast("long")


def _revenue(amount: str = "amount") -> F.Column:
    return F.sum(amount).cast("decimal(38,6)")


def daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, revenue and cancellations per order date (null is a group)."""
    orders = current_orders_valued(spark, tables_dir)
    return (orders.groupBy(F.col("order_day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"), _units().alias("units"),
                 _revenue().alias("revenue"),
                 F.count_if(F.col("status") == CANCELLED).alias("cancelled")))


def rolling_revenue_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each order date and of the 7 calendar days ending on it.

    Each day's total is sent to the 7 dates whose window holds it and summed
    there, so no single-partition window is needed.
    """
    daily = (current_orders_valued(spark, tables_dir).where(F.col("order_day").isNotNull())
             .groupBy("order_day").agg(_revenue().alias("day_revenue")))
    spread = (daily.select(F.explode(F.sequence(F.col("order_day"), F.date_add("order_day", 6)))
                           .alias("order_date"), "day_revenue")
              .groupBy("order_date").agg(F.sum("day_revenue").cast("decimal(38,6)").alias("revenue_7d")))
    return (daily.withColumnRenamed("order_day", "order_date")
            .join(spread, "order_date", "inner")
            .select("order_date", "day_revenue", "revenue_7d"))


def revenue_by_warehouse_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per stored warehouse and order month."""
    orders = current_orders_valued(spark, tables_dir)
    return (orders.groupBy("warehouse_id", year_month(F.col("order_day")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")))


def _per_key_totals(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
        _revenue().alias("revenue"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.min("order_day").alias("first_order"), F.max("order_day").alias("last_order"))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per product category (missing products: null)."""
    per_product = _per_key_totals(current_orders_valued(spark, tables_dir), "product_id")
    products = current(spark, tables_dir, "products").select("product_id", "category")
    return (per_product.join(products, "product_id", "left")
            .groupBy("category")
            .agg(F.sum("orders").alias("orders"), _units("units").alias("units"),
                 _revenue("revenue").alias("revenue")))


def _top(df: DataFrame, order_cols, n: int) -> DataFrame:
    top = df.orderBy(*order_cols).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the greatest revenue, ties to the lower id."""
    per_customer = (_per_key_totals(current_orders_valued(spark, tables_dir), "customer_id")
                    .where(F.col("customer_id").isNotNull()))
    top = _top(per_customer, [F.col("revenue").desc(), F.col("customer_id").asc()], n)
    return top.select("rank", "customer_id", "orders", "revenue")


def top_products_by_units(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n products with the most units ordered, ties to the lower id."""
    per_product = (_per_key_totals(current_orders_valued(spark, tables_dir), "product_id")
                   .where(F.col("product_id").isNotNull())
                   .withColumn("units", F.coalesce("units", F.lit(0)).cast("long")))
    top = _top(per_product, [F.col("units").desc(), F.col("product_id").asc()], n)
    return top.select("rank", "product_id", "units", "orders")


def customer_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer of a current order: orders, units, revenue, first and last
    order date, and the current tier (null for unknown customers)."""
    per_customer = (_per_key_totals(current_orders_valued(spark, tables_dir), "customer_id")
                    .where(F.col("customer_id").isNotNull()))
    customers = current(spark, tables_dir, "customers").select("customer_id", "customer_tier")
    return (per_customer.join(customers, "customer_id", "left")
            .select("customer_id", "orders", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    "revenue", "first_order", "last_order", "customer_tier"))


def cancellation_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders ending cancelled per customer tier as stored."""
    per_customer = _per_key_totals(current_orders_valued(spark, tables_dir), "customer_id")
    customers = current(spark, tables_dir, "customers").select("customer_id", "customer_tier")
    return (per_customer.join(customers, "customer_id", "left")
            .groupBy("customer_tier")
            .agg(F.sum("orders").alias("orders"), F.sum("cancelled").alias("cancelled"))
            .withColumn("rate", F.col("cancelled").cast("double") / F.col("orders").cast("double")))


def coupon_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, distinct customers and revenue per coupon code (case-insensitive)."""
    orders = current_orders_valued(spark, tables_dir)
    code = F.upper(F.regexp_replace(F.col("coupon"), r"^\s+|\s+$", ""))
    return (orders.withColumn("code", code)
            .where(F.col("code").isNotNull() & (F.length("code") > 0))
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 _revenue().alias("revenue")))


def customer_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span and gaps between consecutive order dates of customers with 2+ orders.

    Orders are first reduced to distinct (customer, date) pairs, so the
    consecutive-date window sees at most one row per calendar day per customer.
    """
    orders = (current_orders_valued(spark, tables_dir)
              .where(F.col("order_day").isNotNull() & F.col("customer_id").isNotNull()))
    per_day = orders.groupBy("customer_id", "order_day").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_day")
    gaps = per_day.withColumn("gap", F.datediff("order_day", F.lag("order_day").over(w)))
    summary = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("orders"), F.min("order_day").alias("first_order"),
        F.max("order_day").alias("last_order"), F.max("gap").alias("max_gap"))
    return (summary.where(F.col("orders") >= 2)
            .select("customer_id", "orders", "first_order", "last_order",
                    F.coalesce("max_gap", F.lit(0)).cast("int").alias("max_gap_days"),
                    (F.datediff("last_order", "first_order").cast("double")
                     / (F.col("orders") - 1).cast("double")).alias("mean_gap_days")))


def cohort_order_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order-month cohort ordering again in later months."""
    orders = (current_orders_valued(spark, tables_dir)
              .where(F.col("order_day").isNotNull() & F.col("customer_id").isNotNull()))
    months = orders.select("customer_id", F.trunc("order_day", "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (months.join(cohorts, "customer_id")
                .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
                .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    return (activity.join(sizes, "cohort")
            .select(year_month(F.col("cohort")).alias("cohort_month"), "months_since",
                    "customers", "cohort_size"))


def normalize_money_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order's money text with its exact value (0 when unusable)."""
    orders = current(spark, tables_dir, "orders")
    return orders.select("order_id", "total_amount",
                         parse_money(F.col("total_amount")).alias("total_value"))


def money_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders and products whose money text is not canonical ``$1,234.50``."""
    def audit(df: DataFrame, source: str, key: str, text: str) -> DataFrame:
        return (df.where(~is_canonical_money(F.col(text)))
                .select(F.lit(source).alias("source"), F.col(key).alias("id"),
                        F.col(text).alias("money_text"),
                        parse_money(F.col(text)).alias("value"),
                        money_parsed(F.col(text)).alias("parsed")))
    return (audit(current(spark, tables_dir, "orders"), "orders", "order_id", "total_amount")
            .unionByName(audit(current(spark, tables_dir, "products"), "products", "product_id", "price")))


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str,
                                    relative_sd: float = 0.01) -> DataFrame:
    """Rows and an approximate count of distinct customers per ingest run date.

    HyperLogLog++ keeps a few kilobytes per date whatever the number of
    customers; the default 1% relative standard deviation keeps estimates
    well within 5%.
    """
    orders = read_bronze(spark, tables_dir, "orders")
    return (orders.groupBy("_ingest_run_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("customer_id", relative_sd).cast("double")
                 .alias("distinct_customers")))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current order values.

    ``percentile_approx`` keeps a bounded summary per task; with accuracy 10,000
    the rank error is at most n / 10,000.
    """
    values = current(spark, tables_dir, "orders").select(
        parse_money(F.col("total_amount")).cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (values.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_customers(spark: SparkSession, tables_dir: str,
                           share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all order history rows.

    Counts are exact: the per-customer count is an ordinary aggregate, combined
    in each task before the shuffle, and the total is a scalar subquery.
    """
    orders = read_bronze(spark, tables_dir, "orders").select("customer_id")
    total = orders.select(F.count(F.lit(1))).scalar()
    return (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
            .where(F.col("count") >= F.lit(share) * total)
            .select("customer_id", F.col("count").cast("double").alias("est_rows")))



def canonical_money_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order's and product's money text rewritten as canonical
    ``$1,234.50`` text."""
    orders = current(spark, tables_dir, "orders").select(
        F.lit("orders").alias("source"), F.col("order_id").alias("id"),
        F.col("total_amount").alias("money_text"))
    products = current(spark, tables_dir, "products").select(
        F.lit("products").alias("source"), F.col("product_id").alias("id"),
        F.col("price").alias("money_text"))
    both = orders.unionByName(products)
    return both.withColumn("canonical", format_money(parse_money(F.col("money_text"))))


def open_order_stock_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with orders still to be shipped: units needed, in stock and lacking."""
    needed = (current(spark, tables_dir, "orders").where(F.col("status").isin("Pending", "Processing"))
              .groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("open_orders"),
                   F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("open_units")))
    stock = current(spark, tables_dir, "products").select("product_id", "stock_quantity")
    lacking = F.when(F.col("stock_quantity").isNotNull(),
                     F.greatest(F.lit(0).cast("long"), F.col("open_units") - F.col("stock_quantity")))
    return needed.join(stock, "product_id", "left").withColumn("shortfall", lacking)
