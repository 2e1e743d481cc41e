"""Exports read back to exactly what was written."""

from __future__ import annotations

import glob
import json
from datetime import date
from decimal import Decimal

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType)

from depotline.plans import exports
from depotline.sources.files import read_csv, read_json_arrays, write_csv, write_json_arrays

SCHEMA = StructType([
    StructField("id", LongType()), StructField("text", StringType()), StructField("code", StringType()),
    StructField("day", DateType()), StructField("amount", DecimalType(9, 6)), StructField("n", IntegerType()),
])

# Made-up values covering quoting, white space, accents, combining marks and empty versus null.
ROWS = [
    (1, 'say "hi", then go', "07094", date(2024, 1, 5), Decimal("40.712800"), 3),
    (2, "  padded\t", "", date(2024, 2, 29), Decimal("-74.006000"), None),
    (3, None, None, None, None, 0),
    (4, "Zéso Ñari", "0", date(2023, 12, 31), Decimal("0.000001"), -1),
    (5, "Café line\nbreak", "a,b", date(2024, 7, 4), Decimal("1.500000"), 7),
]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "csv")
    assert write_csv(df, path)
    back = read_csv(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    first_lines = [open(f, encoding="utf-8").readline().strip() for f in glob.glob(f"{path}/*.csv")]
    assert all(line == "id,text,code,day,amount,n" for line in first_lines)


def test_csv_empty_input_writes_nothing(spark, tmp_path):
    assert not write_csv(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_json_arrays_round_trip_and_bound(spark, tmp_path):
    df = spark.createDataFrame(ROWS * 3, SCHEMA).repartition(2)
    path = str(tmp_path / "json")
    assert write_json_arrays(df, path, max_records=4)
    files = [f for f in glob.glob(f"{path}/**/*.txt", recursive=True)]
    sizes = []
    for f in files:
        content = json.load(open(f, encoding="utf-8"))
        assert isinstance(content, list)
        sizes.append(len(content))
        assert all(set(obj) == set(SCHEMA.fieldNames()) for obj in content)
    assert sum(sizes) == 15 and max(sizes) <= 4
    back = read_json_arrays(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_landed_orders_read_back_and_append(spark, sf0001, tmp_path):
    landed = exports.land_serving_orders(spark, sf0001, str(tmp_path))
    orders = exports.serving_orders(spark, sf0001).drop("_ingest_timestamp")
    assert landed.drop("folder").exceptAll(orders).count() == 0
    assert landed.count() == orders.count()
    assert exports.land_serving_orders(spark, sf0001, str(tmp_path)).count() == 2 * orders.count()
