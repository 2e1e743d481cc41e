"""Site clustering and learned estimates over the serving tables (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from depotline.functions.geo import haversine_miles
from depotline.functions.money import parse_money
from depotline.operators.current import INGEST_TS, current_rows
from depotline.operators.joins import hot_keys, salted_join
from depotline.operators.kmeans import kmeans
from depotline.operators.nearest import sites_with_position
from depotline.plans.serving import current
from depotline.plans.shipping import customer_shipping
from depotline.session import checkpoint_dir
from depotline.sources.tables import read_bronze

_CLUSTER_SCHEMA = StructType([
    StructField("warehouse_id", LongType()), StructField("center_lat", DoubleType()),
    StructField("center_lon", DoubleType()), StructField("customers", LongType()),
    StructField("rounds", IntegerType())])


def warehouse_site_clustering(spark: SparkSession, tables_dir: str, max_rounds: int = 50) -> DataFrame:
    """k-means of customer positions started from the current warehouse sites;
    where each site would best sit to serve its nearest customers."""
    customers = current(spark, tables_dir, "customers").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sites = sites_with_position(current(spark, tables_dir, "warehouses")).orderBy("warehouse_id")
    start = [(r["warehouse_id"], r["lat"], r["lon"]) for r in sites.collect()]
    if not start:
        return spark.createDataFrame([], _CLUSTER_SCHEMA)
    centers, rounds = kmeans(customers, start, x="latitude", y="longitude", max_rounds=max_rounds)
    return spark.createDataFrame([(cid, cx, cy, n, rounds) for cid, cx, cy, n in centers],
                                 _CLUSTER_SCHEMA)


OPEN_STATUSES = ("Pending", "Processing", "Shipped", "On Hold")
ENDED_STATUSES = ("Delivered", "Cancelled")


def _label(column: F.Column) -> F.Column:
    """A category label for encoding: trimmed and lower-cased, with missing or
    empty as 'unknown' (so 'Gold ' and 'gold' are one level)."""
    text = F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))
    return F.when(F.length(text) > 0, text).otherwise(F.lit("unknown"))


def _status(column: F.Column) -> F.Column:
    return F.trim(F.initcap(column))


def _order_features(spark: SparkSession, tables_dir: str, orders: DataFrame) -> DataFrame:
    """Order versions with numeric and categorical features from the version itself,
    its customer and its product.  Busy customers and products are spread over tasks."""
    customers = current(spark, tables_dir, "customers")
    products = current(spark, tables_dir, "products").select(
        "product_id", _label(F.lower("category")).alias("category"),
        parse_money(F.col("price")).cast("double").alias("price"))
    shipping = customer_shipping(customers, current(spark, tables_dir, "warehouses")).select(
        "customer_id", _label(F.col("customer_tier")).alias("tier"),
        F.coalesce("distance_miles", F.lit(-1.0)).alias("distance"))
    history = read_bronze(spark, tables_dir, "orders")
    joined = salted_join(orders, shipping, "customer_id", hot=hot_keys(history, "customer_id"), salt_by=["order_id"])
    joined = salted_join(joined, products, "product_id", hot=hot_keys(history, "product_id"), salt_by=["order_id"])
    return joined.select("order_id", "status", _status(F.col("status")).alias("status_norm"),
                         F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
                         parse_money(F.col("total_amount")).cast("double").alias("amount"),
                         F.coalesce("price", F.lit(0.0)).alias("price"),
                         F.coalesce("distance", F.lit(-1.0)).alias("distance"),
                         F.coalesce("tier", F.lit("unknown")).alias("tier"),
                         F.coalesce("category", F.lit("unknown")).alias("category"),
                         F.col("coupon").isNotNull().cast("double").alias("has_coupon"))


def cancellation_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in ("status_norm", "tier", "category")]
    encoder = OneHotEncoder(inputCols=["status_norm_ix", "tier_ix", "category_ix"],
                            outputCols=["status_oh", "tier_oh", "category_oh"])
    assembler = VectorAssembler(inputCols=["quantity", "amount", "price", "distance", "has_coupon",
                                           "status_oh", "tier_oh", "category_oh"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def cancellation_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of ended orders while they were open: the newest version of each
    open status, labelled 1 if the order was cancelled in the end."""
    ended = (current(spark, tables_dir, "orders")
             .select("order_id", (_status(F.col("status")) == "Cancelled").cast("double").alias("label"),
                     _status(F.col("status")).alias("outcome"))
             .where(F.col("outcome").isin(*ENDED_STATUSES)).drop("outcome"))
    versions = (read_bronze(spark, tables_dir, "orders").where(_status(F.col("status")).isin(*OPEN_STATUSES)))
    return _order_features(spark, tables_dir, current_rows(versions, ["order_id", "status"])).join(ended, "order_id")


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from ended orders, as they were while open, which ones are cancelled;
    score each open order's chance of ending that way."""
    checkpoint_dir(spark)
    model = cancellation_pipeline().fit(cancellation_training_set(spark, tables_dir).checkpoint())
    orders = current(spark, tables_dir, "orders").where(_status(F.col("status")).isin(*OPEN_STATUSES))
    scored = model.transform(_order_features(spark, tables_dir, orders))
    return scored.select("order_id", "status",
                         vector_to_array("probability")[1].alias("cancel_probability"))


def delivery_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: hours from its first Shipped version to its first Delivered one."""
    orders = read_bronze(spark, tables_dir, "orders")
    ts = F.col(INGEST_TS)
    per = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "Shipped", ts)).alias("shipped_at"),
        F.min(F.when(F.col("status") == "Delivered", ts)).alias("delivered_at"))
    return (per.where(F.col("delivered_at") >= F.col("shipped_at"))
            .select("order_id", ((F.unix_micros("delivered_at") - F.unix_micros("shipped_at"))
                                 / 3.6e9).alias("label")))


def _transit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with the distance from the customer to the stored
    warehouse, the customer tier and the warehouse."""
    orders = current(spark, tables_dir, "orders").select("order_id", "customer_id", "warehouse_id", "status")
    customers = current(spark, tables_dir, "customers").select(
        "customer_id", _label(F.col("customer_tier")).alias("tier"),
        F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    sites = sites_with_position(current(spark, tables_dir, "warehouses"))
    busy = hot_keys(read_bronze(spark, tables_dir, "orders"), "customer_id")
    joined = (salted_join(orders, customers, "customer_id", hot=busy, salt_by=["order_id"])
              .join(sites.withColumnRenamed("lat", "w_lat").withColumnRenamed("lon", "w_lon"),
                    "warehouse_id", "left"))
    miles = haversine_miles(F.col("c_lat"), F.col("c_lon"), F.col("w_lat"), F.col("w_lon"))
    return joined.select("order_id", "status", F.coalesce(miles, F.lit(-1.0)).alias("distance"),
                         F.coalesce("tier", F.lit("unknown")).alias("tier"),
                         F.coalesce("w_lat", F.lit(-90.0)).alias("site_lat"),
                         F.coalesce("w_lon", F.lit(-180.0)).alias("site_lon"))


def transit_pipeline() -> Pipeline:
    """The warehouse enters by its position, so any number of warehouses will do."""
    indexer = StringIndexer(inputCol="tier", outputCol="tier_ix", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["distance", "tier_ix", "site_lat", "site_lon"], outputCol="features")
    model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, maxBins=64,
                         seed=11)
    return Pipeline(stages=[indexer, assembler, model])


def transit_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transit_features(spark, tables_dir).join(delivery_hours(spark, tables_dir), "order_id")


def transit_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn shipped-to-delivered hours; predict them for every open order."""
    checkpoint_dir(spark)
    features = _transit_features(spark, tables_dir).checkpoint()
    model = transit_pipeline().fit(features.join(delivery_hours(spark, tables_dir), "order_id"))
    status = F.trim(F.initcap(F.col("status")))
    open_orders = features.where(status.isin(*OPEN_STATUSES))
    return model.transform(open_orders).select("order_id", "status",
                                               F.col("prediction").alias("predicted_delay_hours"))
