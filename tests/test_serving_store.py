"""Commits of the serving store, and the names that readers use."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.plans import publish as publishing
from depotline.plans.dashboard import dashboard_rows, figures_of, label_counts
from depotline.plans.publish import ServingStore, bronze_tables, create_named_tables, publish
from depotline.schema import DATASETS, PRODUCTS


def test_commit_after_a_half_written_one(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    store.ensure()
    broken = tmp_path / "commits" / "commit=0000000002"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("half")
    rows = [tuple(row) for row in store.state().collect()]
    assert store._commit(rows) == "0000000003"
    assert store.latest_version() == "0000000003" and store.state().count() == 4


def test_names_follow_every_commit_and_old_ones_stay_readable(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path / "store"))
    names = create_named_tables(store, "depot_names")
    assert create_named_tables(store, "depot_names") == names
    assert all(spark.table(name).count() == 0 for name in names)
    version = store.write_parts("products", spark.createDataFrame([(7, "lamp")], "product_id long, product_name string").select(
        *[F.col(c.name).cast(c.data_type) if c.name in ("product_id", "product_name")
          else F.lit(None).cast(c.data_type).alias(c.name) for c in PRODUCTS.columns]))
    assert spark.table("depot_names.products").count() == 0
    stamp = datetime(2024, 5, 1)
    store._commit([("products", stamp, stamp, [version] * store.parts, 1) if row.dataset_name == "products" else tuple(row)
                   for row in store.state().collect()])
    assert [row.product_name for row in spark.table("depot_names.products").collect()] == ["lamp"]
    assert [row.dataset_name for row in spark.table("depot_names.ingestion_watermark").collect()] == ["products"]
    assert store.table_as_of("products", 1).count() == 0 and store.table_as_of("products", 2).count() == 1


def test_dashboard_figures_follow_every_publish(spark, odd, tmp_path):
    store = ServingStore(spark, str(tmp_path), parts=3)
    store.ensure()
    assert [(row.section, row.label, row.n) for row in store.dashboard().collect()] == [
        ("entity", "customers", 0), ("entity", "products", 0), ("entity", "warehouses", 0), ("entity", "orders", 0), ("revenue", "$0.00", 0)]
    bronze, seen = bronze_tables(spark, odd), []
    for end in ("2024-04-01", "2024-04-02", "2025-06-01"):
        publish(spark, store, {name: table.where(F.col("_ingest_timestamp") < end) for name, table in bronze.items()})
        recount = dashboard_rows(reduce(DataFrame.unionByName, [
            figures_of(label_counts(store.table(name), dataset), dataset) for name, dataset in DATASETS.items()])).collect()
        seen.append(store.dashboard().collect())
        assert seen[-1] == recount
        assert not [file for file in store.dashboard().inputFiles() if "/tables/" in file]
    assert len({row.n for rows in seen for row in rows if row.label == "orders"}) > 1


def test_a_small_increment_leaves_the_files_of_other_parts(spark, sf001, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    store.ensure()
    bronze = bronze_tables(spark, sf001)
    before = {row.dataset_name: row for row in publish(spark, store, bronze).collect()}
    orders = {row.order_id: row for row in store.table("orders").collect()}
    files = {path: path.stat().st_mtime_ns for path in tmp_path.glob("tables/*/*/*/*.parquet")}
    later = (F.col("_ingest_timestamp") + F.expr("interval 400 days")).alias("_ingest_timestamp")
    one = bronze["orders"].where(F.col("order_id") == min(orders)).limit(1)
    one = one.select(*[later if name == "_ingest_timestamp" else F.lit("Lost").alias(name) if name == "status" else name
                       for name in one.columns])
    after = {row.dataset_name: row for row in publish(spark, store, bronze | {"orders": one}).collect()}
    changed = [old != new for old, new in zip(before["orders"].part_versions, after["orders"].part_versions)]
    assert sum(changed) == 1
    assert all(after[name].part_versions == before[name].part_versions for name in before if name != "orders")
    assert files == {path: path.stat().st_mtime_ns for path in files}
    new_parts = {path.parent for path in tmp_path.glob("tables/*/*/*/*.parquet")} - {path.parent for path in files}
    assert [path.name for path in new_parts] == [f"part={changed.index(True)}"]
    found = {row.order_id: row for row in store.table("orders").collect()}
    assert found.keys() == orders.keys() and found[min(orders)].status == "Lost"
    assert all(found[key] == orders[key] for key in orders if key != min(orders))


def test_a_publish_writes_its_increment_alone_until_versions_are_many(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "MOST_VERSIONS", 3)
    store = ServingStore(spark, str(tmp_path / "store"), parts=1)
    create_named_tables(store, "depot_layers")
    column = {"product_id": "id", "product_name": "concat(day, ' ', id)", "_source_file": "'f'",
              "_ingest_timestamp": "timestamp'2024-01-01' + make_interval(0, 0, 0, day)"}
    names = [*PRODUCTS.column_names, "_source_file"]
    none = {name: spark.createDataFrame([], dataset.schema).withColumn("_source_file", F.lit("f"))
            for name, dataset in DATASETS.items()}
    expected, written, commits = {}, [], []
    for day, ids in enumerate([range(20), [3, 20], [3, 4], [5], [21]]):
        rows = spark.createDataFrame([(i, day) for i in ids], "id long, day int").select(
            *[F.expr(column.get(name, "null")).alias(name) for name in names])
        publish(spark, store, none | {"products": rows})
        expected |= {i: f"{day} {i}" for i in ids}
        commits.append(dict(expected))
        stack = store.state().where("dataset_name = 'products'").first().part_versions[0].split(",")
        written.append((len(stack), spark.read.parquet(f"{tmp_path}/store/tables/products/version={stack[-1]}").count()))
        for table in (store.table("products"), spark.table("depot_layers.products")):
            assert sorted(tuple(row) for row in table.select("product_id", "product_name").collect()) == sorted(expected.items())
        assert [row.n for row in store.dashboard().where("label = 'products'").collect()] == [len(expected)]
    assert written == [(1, 20), (2, 2), (3, 2), (1, 21), (2, 1)]
    for number, rows in enumerate(commits, 2):
        assert {row.product_id: row.product_name for row in store.table_as_of("products", number).collect()} == rows
