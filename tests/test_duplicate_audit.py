"""Orders taken from one landed file more than once."""

from __future__ import annotations

from datetime import datetime, timedelta

from depotline.plans.audits import duplicate_ingest_audit

T0 = datetime(2024, 5, 1, 6)


def test_copies_replays_and_versions_are_told_apart_without_multiplying_rows(spark, tmp_path):
    # Made-up history: an order with a copy, a replay and a second payload, and a single row.
    rows = [(1, "Pending", None, "f1", T0, "2024-05-01"), (1, "Pending", None, "f1", T0, "2024-05-01"),
            (1, "Pending", None, "f1", T0 + timedelta(days=9), "2024-05-10"), (1, None, "Pending", "f1", T0, "2024-05-01"),
            (1, "Pending", None, "f2", T0, "2024-05-01")]
    schema = "order_id long, status string, coupon string, _source_file string, _ingest_timestamp timestamp, _ingest_run_date string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "bronze_orders.parquet"))
    found = duplicate_ingest_audit(spark, str(tmp_path))
    assert [tuple(row) for row in found.collect()] == [(1, "f1", 4, 2, 2, 1)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
