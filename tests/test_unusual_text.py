"""Text that patterns and parsers trip over: very long strings, line separators,
trailing junk.  All texts are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from depotline.functions.jsontext import json_string
from depotline.functions.money import is_canonical_money
from depotline.operators.graph import connected_components, linked_components
from depotline.operators.merge import applicable_edits


def test_line_separators_stay_inside_json_strings(spark):
    texts = ["a b", "a\u0085b", "a\nb", "", "é"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(json_string(F.col("s"))).collect()
    assert [json.loads(r[0]) for r in rows] == texts


def test_money_followed_by_a_line_feed_is_not_canonical(spark):
    rows = spark.createDataFrame([("$5.00",), ("$5.00\n",)], "s string")
    assert [r[0] for r in rows.select(is_canonical_money(F.col("s"))).collect()] == [True, False]


def test_edit_body_must_be_exactly_one_object(spark):
    edits = spark.createDataFrame([(1, '{"status":"x"}'), (2, '{"status":"x"} junk'), (3, '[{"status":"x"}]')],
                                  "edit_id long, body string")
    assert [r.edit_id for r in applicable_edits(edits, "status").collect()] == [1]


def test_long_chain_is_one_component(spark):
    chain = spark.range(5000).select(F.col("id").alias("left"), (F.col("id") + 1).alias("right"))
    found = linked_components(chain)
    assert found.count() == 5001
    assert [r[0] for r in found.select("component").distinct().collect()] == [0]


def test_components_of_shared_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (7, "b"), (4, "c"), (4, "c")], "node long, key string")
    assert {r.node: r.component for r in connected_components(rows).collect()} == {1: 1, 2: 1, 7: 1, 4: 4}
