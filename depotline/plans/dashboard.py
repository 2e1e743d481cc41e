"""Dashboard figures and filter lists over the serving tables."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotline.functions.calendar import utc_date
from depotline.functions.money import format_money, parse_money
from depotline.operators.current import INGEST_TS, current_values
from depotline.plans.serving import current
from depotline.schema import DATASETS, Dataset
from depotline.session import checkpoint_dir
from depotline.sources.tables import read_bronze

ENTITY_ORDER = ("customers", "products", "warehouses", "orders")
#: Section that lists a dataset by the values of a column, and that column.
LABEL_COLUMN = {"orders": ("status", "status"), "customers": ("tier", "customer_tier")}
FIGURES = "section string, label string, n long, amount decimal(38,6), first_id long"


def label_counts(rows: DataFrame, dataset: Dataset, *by: str, sign: str | None = None) -> DataFrame:
    """Rows, worth and lowest id for each status of orders or tier of customers; the other
    datasets have one label, null.  All dashboard figures are sums of these.

    ``by`` names further columns to group by.  ``sign`` names a column of 1 and -1, by
    which rows are added or taken away.
    """
    times = F.col(sign) if sign else F.lit(1)
    label = F.col(LABEL_COLUMN[dataset.name][1]) if dataset.name in LABEL_COLUMN else F.lit(None).cast("string")
    worth = parse_money(F.col("total_amount")) if dataset.name == "orders" else F.lit(None).cast("decimal(28,6)")
    return rows.groupBy(*by, label.alias("label")).agg(
        F.sum(times).cast("long").alias("n"),
        F.sum(F.when(times < 0, -worth).otherwise(worth)).cast("decimal(38,6)").alias("amount"),
        F.min(dataset.key).alias("first_id"))


def figures_of(counts: DataFrame, dataset: Dataset, *by: str) -> DataFrame:
    """``(section, label, n, amount, first_id)`` of one dataset from its label counts."""
    no_text, no_amount = F.lit(None).cast("string"), F.lit(None).cast("decimal(38,6)")
    listed = [("entity", F.lit(dataset.name), no_amount)]
    if dataset.name == "orders":
        listed.append(("revenue", no_text, F.col("amount")))
    if dataset.name in LABEL_COLUMN:
        listed.append((LABEL_COLUMN[dataset.name][0], F.col("label"), no_amount))
    figures = F.array(*[F.struct(F.lit(section).alias("section"), label.alias("label"), "n", amount.alias("amount"), "first_id")
                        for section, label, amount in listed])
    return _added_up(counts.select(*by, F.explode(figures).alias("figure")).select(*by, "figure.*"), *by)


def _added_up(figures: DataFrame, *by: str) -> DataFrame:
    return figures.groupBy(*by, "section", "label").agg(
        F.sum("n").alias("n"), F.sum("amount").cast("decimal(38,6)").alias("amount"), F.min("first_id").alias("first_id"))


def no_rows_yet(spark: SparkSession) -> DataFrame:
    """The figures that are listed even for empty tables."""
    zero = [("entity", name, 0, None, None) for name in ENTITY_ORDER] + [("revenue", None, 0, Decimal(0), None)]
    return spark.createDataFrame(zero, FIGURES)


def dashboard_rows(figures: DataFrame) -> DataFrame:
    """The dashboard's rows from the figures of all datasets: by section (entity, revenue,
    status, tier), with status and tier groups in order of their lowest id."""
    figures = _added_up(figures.unionByName(no_rows_yet(figures.sparkSession)))
    tier, revenue = F.col("section") == "tier", F.col("section") == "revenue"
    # There is one row per label, however large the tables are.
    customers = F.max(F.when(F.col("label").eqNullSafe("customers") & (F.col("section") == "entity"), F.col("n"))).over(
        Window.partitionBy(F.lit(0)))
    share = F.floor(F.col("n").cast("double") / F.greatest(customers, F.lit(1)).cast("double") * 100.0 + 0.5).cast("int")
    place = F.when(F.col("section") == "entity", F.array_position(F.lit(list(ENTITY_ORDER)), F.col("label"))).otherwise(F.col("first_id"))
    return (figures.select("section", F.when(revenue, format_money(F.col("amount"))).otherwise(F.col("label")).alias("label"), "n",
                           F.when(tier, share).alias("share_pct"), "amount", place.alias("_place"))
            # The sections' names happen to be in the order of the alphabet.
            .orderBy("section", "_place").select("section", "label", "n", "share_pct", "amount"))


def _needed(dataset: Dataset) -> list[str]:
    return {"orders": ["status", "total_amount"], "customers": ["customer_tier"]}.get(dataset.name, [])


def dashboard_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts, total revenue (cancelled orders included), orders per
    status and customers per tier with whole-number shares."""
    found = []
    for name in ENTITY_ORDER:
        dataset, history = DATASETS[name], read_bronze(spark, tables_dir, name)
        needed = _needed(dataset)
        rows = current_values(history, dataset.key, needed) if needed else history.select(dataset.key).distinct()
        found.append(figures_of(label_counts(rows, dataset), dataset))
    return dashboard_rows(reduce(DataFrame.unionByName, found))


def dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity counts, revenue, orders per status and customers per tier as they stood at
    the end of each UTC day on which anything was ingested.

    A row counts from the day it becomes current until a later day replaces it.  So each
    key adds to the figures on the first day and takes away on the second, and the figures
    of a day are running sums over few rows: one per day and label.
    """
    found = []
    for name in ENTITY_ORDER:
        dataset = DATASETS[name]
        key, needed = dataset.key, _needed(dataset)
        history = read_bronze(spark, tables_dir, name).withColumn("day", utc_date(F.col(INGEST_TS)))
        # At most one row per key and day is left, also of a key with very many versions.
        last = current_values(history, [key, "day"], needed) if needed else history.select(key, "day").distinct()
        replaced = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
        turns = F.array(F.struct(F.col("day"), F.lit(1).alias("sign")), F.struct(replaced.alias("day"), F.lit(-1).alias("sign")))
        changes = (last.withColumn("turns", turns).select(key, *needed, F.inline("turns")).where(F.col("day").isNotNull()))
        found.append(figures_of(label_counts(changes, dataset, "day", sign="sign"), dataset, "day"))
    checkpoint_dir(spark)
    changes = reduce(DataFrame.unionByName, found).checkpoint()
    first = no_rows_yet(spark).withColumn("day", changes.select(F.min("day")).scalar()).where(F.col("day").isNotNull())
    days = changes.select(F.array_sort(F.collect_set("day"))).scalar()
    label = Window.partitionBy("section", "label").orderBy("day")
    always = F.col("section").isin("entity", "revenue")
    return (_added_up(changes.unionByName(first), "day")
            .select("section", "label", F.sum("n").over(label).alias("n"), F.sum("amount").over(label).cast("decimal(38,6)").alias("amount"),
                    F.col("day").alias("since"), F.lead("day").over(label).alias("until"), days.alias("days"))
            .where(always | (F.col("n") > 0))
            .select(F.explode(F.filter("days", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))).alias("day"),
                    "section", "label", "n", "amount"))


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct categories of the serving products as stored, by code point, null last."""
    return (current(spark, tables_dir, "products").select("category").distinct()
            .orderBy(F.col("category").asc_nulls_last()))


def entity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four serving tables."""
    parts = [current(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(name).alias("entity"), "n") for name in ENTITY_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue over all serving orders (cancelled included), with the
    amount rendered as money text; 0 when there are no orders."""
    orders = current_values(read_bronze(spark, tables_dir, "orders"), "order_id", ["total_amount"])
    total = F.coalesce(F.sum(parse_money(F.col("total_amount"))), F.lit(0)).cast("decimal(38,6)")
    return (orders.agg(F.count(F.lit(1)).alias("orders"), total.alias("revenue"))
            .withColumn("revenue_text", format_money(F.col("revenue"))))


def orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status as stored, listed in order of each status's lowest order id."""
    orders = current_values(read_bronze(spark, tables_dir, "orders"), "order_id", ["status"])
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"),
                                         F.min("order_id").alias("first_order_id"))
            .orderBy("first_order_id"))


def tier_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per tier as stored with a whole-number share (divide first,
    then round half up), listed in order of each tier's lowest customer id."""
    customers = current_values(read_bronze(spark, tables_dir, "customers"), "customer_id", ["customer_tier"])
    total = customers.select(F.count(F.lit(1))).scalar()
    share = F.floor(F.col("customers").cast("double") / F.greatest(total, F.lit(1)).cast("double")
                    * 100.0 + 0.5).cast("int")
    return (customers.groupBy("customer_tier")
            .agg(F.count(F.lit(1)).alias("customers"), F.min("customer_id").alias("_first"))
            .orderBy("_first").select("customer_tier", "customers", share.alias("share_pct")))
