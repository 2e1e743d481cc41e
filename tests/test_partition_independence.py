"""Results do not depend on how many partitions a shuffle uses."""

from __future__ import annotations

import pytest

from depotline.plans import history, sales, shipping


@pytest.mark.parametrize("query", [sales.daily_order_volume, history.customer_tier_history,
                                   history.orders_with_tier_at_order_time,
                                   shipping.enrich_orders_shipping])
def test_same_rows_for_any_partition_count(spark, odd, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, query(spark, odd).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
