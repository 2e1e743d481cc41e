"""Data-quality audits over the Bronze history and the serving tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from depotline.functions.calendar import utc_date
from depotline.functions.jsonline import folder_date, landing_dataset
from depotline.operators.current import INGEST_TS, SOURCE_FILE
from depotline.operators.graph import connected_components
from depotline.operators.joins import dimension_join, hot_keys, salted_join
from depotline.plans.serving import current
from depotline.sources.tables import BRONZE_TABLES, read_bronze

_BRONZE_ORDER = ("orders", "customers", "products", "warehouses")


def _null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One pass over a table: nulls and blanks of every column, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for pos, field in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n{pos}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(F.col(field.name).rlike(r"^[ \t]*$")).alias(f"b{pos}"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"b{pos}"))
    wide = df.agg(*aggs)
    entries = ", ".join(f"'{f.name}', n{pos}, b{pos}" for pos, f in enumerate(df.schema.fields))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(df.schema.fields)}, {entries}) as (column_name, nulls, blanks)"),
        F.col("_rows").alias("rows")).select("table_name", "column_name", "rows", "nulls", "blanks")


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank counts for every column of the four Bronze tables."""
    parts = [_null_profile(read_bronze(spark, tables_dir, d), BRONZE_TABLES[d]) for d in _BRONZE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders taken from the same landed file more than once: retried copies,
    replays (new stamps) and same-file versions (different payloads).

    A digest stands for the payload, so that the long texts are not shuffled.  Rows are
    dealt out by order and file once; there, equal values are neighbours after sorting.
    """
    orders = read_bronze(spark, tables_dir, "orders")
    group = ["order_id", SOURCE_FILE]
    payload = [F.col(c).cast("string").alias(c) for c in orders.columns if c not in (*group, INGEST_TS, "_ingest_run_date")]
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*payload)), 256)), 1, 16)
    rows = orders.select(*group, INGEST_TS, "_ingest_run_date", digest.alias("digest")).repartition(*group)

    def differs(columns: list[str], order: list[str]) -> Column:
        """True unless the row before, within its group, has the same values."""
        before = Window.partitionBy(*group).orderBy(*order)
        return reduce(Column.__or__, [~F.col(c).eqNullSafe(F.lag(c).over(before)) for c in columns])

    by_stamp = [INGEST_TS, "digest", "_ingest_run_date"]
    marked = rows.select(*group, differs([INGEST_TS], by_stamp).alias("new_stamp"),
                         differs(by_stamp, by_stamp).alias("new_row"),
                         differs(["digest"], ["digest"]).alias("new_payload"))
    return (marked.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("new_stamp").alias("stamps"),
                 F.count_if("new_payload").alias("payloads"), F.count_if(~F.col("new_row")).alias("exact_copies"))
            .where(F.col("rows") > 1))


def late_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files first ingested on a later UTC date than their folder date."""
    stamps = None
    for dataset in _BRONZE_ORDER:
        part = read_bronze(spark, tables_dir, dataset).select(SOURCE_FILE, INGEST_TS)
        stamps = part if stamps is None else stamps.unionByName(part)
    per_file = stamps.groupBy(SOURCE_FILE).agg(F.min(INGEST_TS).alias("_first"),
                                               F.count(F.lit(1)).alias("rows"))
    out = per_file.select(
        landing_dataset(F.col(SOURCE_FILE)).alias("dataset"), SOURCE_FILE,
        folder_date(F.col(SOURCE_FILE)).alias("folder_date"),
        utc_date(F.col("_first")).alias("first_ingest"), "rows")
    return (out.where(F.col("first_ingest") > F.col("folder_date"))
            .select("dataset", SOURCE_FILE, "folder_date", "first_ingest",
                    F.datediff("first_ingest", "folder_date").alias("lag_days"), "rows"))


def _missing_flags(referenced: DataFrame, known: DataFrame, key: str, flag: str) -> DataFrame:
    """Per distinct key in ``referenced``: true when no serving row has it."""
    keys = referenced.where(F.col(key).isNotNull()).select(key).distinct()
    return (keys.join(known.select(key).distinct().withColumn("_found", F.lit(True)), key, "left")
            .select(key, F.col("_found").isNull().alias(flag)))


def referential_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving orders pointing at a customer, product or warehouse missing from
    the serving tables.

    Keys are checked once per distinct key of the order history (a superset of
    the keys current orders hold), and the flags are joined to the current
    orders with salted joins, so a hot customer or product is spread over
    many tasks and the current orders are computed once.
    """
    history = read_bronze(spark, tables_dir, "orders")
    orders = current(spark, tables_dir, "orders").select(
        "order_id", "customer_id", "product_id", "warehouse_id")
    customers = current(spark, tables_dir, "customers").select("customer_id")
    products = current(spark, tables_dir, "products").select("product_id")
    warehouses = current(spark, tables_dir, "warehouses").select("warehouse_id")
    flagged = salted_join(orders, _missing_flags(history, customers, "customer_id", "mc"),
                          "customer_id", "left", hot=hot_keys(history, "customer_id"),
                          salt_by=["order_id"])
    flagged = salted_join(flagged, _missing_flags(history, products, "product_id", "mp"),
                          "product_id", "left", hot=hot_keys(history, "product_id"),
                          salt_by=["order_id"])
    flagged = dimension_join(flagged, _missing_flags(history, warehouses, "warehouse_id", "mw"),
                             "warehouse_id", "left")
    out = flagged.select(
        "order_id",
        F.coalesce(F.col("mc"), F.col("customer_id").isNull()).alias("missing_customer"),
        F.coalesce(F.col("mp"), F.col("product_id").isNull()).alias("missing_product"),
        F.coalesce(F.col("mw"), F.lit(False)).alias("missing_warehouse"))
    return out.where(F.col("missing_customer") | F.col("missing_product") | F.col("missing_warehouse"))


def email_key(email: F.Column) -> F.Column:
    """Email with surrounding white space removed and lower-cased; null if empty."""
    key = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(F.length(key) > 0, key)


def phone_key(phone: F.Column) -> F.Column:
    """The last ten digits of a phone number with at least ten digits."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def email_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email keys held by two or more serving customers, with their ids."""
    customers = current(spark, tables_dir, "customers")
    keyed = customers.select("customer_id", email_key(F.col("email")).alias("email_key"))
    return (keyed.where(F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving customers linked through a shared email or phone, directly or
    through a chain; one row per customer in a cluster of two or more."""
    customers = current(spark, tables_dir, "customers")
    membership = (customers.select("customer_id",
                                   F.concat(F.lit("e:"), email_key(F.col("email"))).alias("key"))
                  .unionByName(customers.select(
                      "customer_id", F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key")))
                  .where(F.col("key").isNotNull()))
    shared = membership.groupBy("key").agg(F.count_distinct("customer_id").alias("n")).where("n >= 2")
    linked = membership.join(shared.select("key"), "key", "left_semi")
    components = connected_components(linked, node="customer_id", key="key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .select("customer_id", F.col("component").alias("cluster_id"), "cluster_size"))

