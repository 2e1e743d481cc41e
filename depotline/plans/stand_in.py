"""A generated stand-in for the four datasets, as large as the real ones."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.functions.money import parse_money
from depotline.schema import DATASETS, PUBLISH_ORDER
from depotline.session import fresh_work_dir
from depotline.sources.files import landing_folder
from depotline.sources.generate import generate, generate_and_land
from depotline.sources.tables import read_bronze

#: First key of each dataset, and its column of money text.
FIRST_KEYS = {"customers": 1001, "products": 2001, "warehouses": 4001, "orders": 3001}
MONEY = {"products": "price", "orders": "total_amount"}


def follows_formulas(dataset: str, n: int) -> Column:
    """True for a landed row that row ``i`` of ``n`` generated ones can be, where ``i``
    is told by the row's key.  Warehouse ids repeat after five rows."""
    i = F.col(DATASETS[dataset].key) - FIRST_KEYS[dataset]
    amount = lambda name, first, step: (
        F.regexp_replace(name, "[$,]", "").try_cast("decimal(28,2)")
        == F.lit(first).cast("decimal(10,2)") + i.cast("decimal(20,0)") * F.lit(step).cast("decimal(10,2)")) \
        & F.col(name).startswith("$")
    rules = [i.between(0, (min(n, 5) if dataset == "warehouses" else n) - 1)]
    if dataset == "products":
        rules.append(amount("price", "19.99", "15.50"))
    if dataset == "orders":
        rules += [amount("total_amount", "25.99", "12.75"), F.col("quantity") == i % 5 + 1,
                  F.col("customer_id") == i % 20 + 1001, F.col("product_id") == i % 20 + 2001]
    return F.coalesce(reduce(Column.__and__, rules), F.lit(False))


def generated_dataset_summary(spark: SparkSession, tables_dir: str, landing_root: str | None = None) -> DataFrame:
    """Generate as many rows per dataset as its history has keys, land them as JSON
    Lines, and report what reading every landed line back gives."""
    counts = {name: read_bronze(spark, tables_dir, name).select(F.count_distinct(DATASETS[name].key)).first()[0]
              for name in PUBLISH_ORDER}
    root, run_time = landing_root or fresh_work_dir(spark, "generated"), datetime.now(timezone.utc)
    written = {row["dataset"]: row["written"] for row in generate_and_land(spark, root, run_time, counts).collect()}
    found = []
    for name, n in counts.items():
        rows = generate(spark, name, 0)
        if n and written[name]:
            rows = spark.read.schema(rows.schema).json(landing_folder(root, name, run_time))
        key, money = DATASETS[name].key, MONEY.get(name)
        total = F.sum(parse_money(F.col(money))) if money else F.lit(None)
        found.append(rows.agg(F.count(F.lit(1)).alias("rows_written"),
                              F.count_if(~follows_formulas(name, n)).alias("rows_wrong"),
                              F.min(key).alias("first_id"), F.max(key).alias("last_id"),
                              total.cast("decimal(38,2)").alias("money_total"))
                     .select(F.lit(name).alias("dataset_name"),
                             ((F.col("rows_written") == n) & F.lit(n > 0)).alias("success"), "*"))
    return reduce(DataFrame.union, found)
