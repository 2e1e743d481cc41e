"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from depotline.plans import (audits, backfill, dashboard, edits, exports, history, landing, publish,
                             sales, shipping, stand_in, validation)
from tests.duckdb_compare import SQL_DIR, assert_same_rows, duckdb_rows, reference_sql

QUERIES = {
    "daily_order_volume": sales.daily_order_volume,
    "rolling_revenue_7d": sales.rolling_revenue_7d,
    "revenue_by_warehouse_month": sales.revenue_by_warehouse_month,
    "revenue_by_category": sales.revenue_by_category,
    "top_customers_by_revenue": sales.top_customers_by_revenue,
    "top_products_by_units": sales.top_products_by_units,
    "open_order_stock_shortfall": sales.open_order_stock_shortfall,
    "customer_value_summary": sales.customer_value_summary,
    "cancellation_rate_by_tier": sales.cancellation_rate_by_tier,
    "coupon_usage_summary": sales.coupon_usage_summary,
    "customer_order_gaps": sales.customer_order_gaps,
    "cohort_order_retention": sales.cohort_order_retention,
    "normalize_money_columns": sales.normalize_money_columns,
    "money_parse_audit": sales.money_parse_audit,
    "approx_heavy_customers": sales.approx_heavy_customers,
    "product_categories": dashboard.product_categories,
    "dashboard_snapshot": dashboard.dashboard_snapshot,
    "dashboard_history": dashboard.dashboard_history,
    "late_order_audit": history.late_order_audit,
    "serving_orders_as_of": history.serving_orders_as_of,
    "serving_change_feed": history.serving_change_feed,
    "order_fulfillment_durations": history.order_fulfillment_durations,
    "order_status_timeline": history.order_status_timeline,
    "status_transition_counts": history.status_transition_counts,
    "customer_tier_history": history.customer_tier_history,
    "product_price_changes": history.product_price_changes,
    "orders_with_tier_at_order_time": history.orders_with_tier_at_order_time,
    "duplicate_ingest_audit": audits.duplicate_ingest_audit,
    "late_file_audit": audits.late_file_audit,
    "referential_integrity_audit": audits.referential_integrity_audit,
    "email_collision_report": audits.email_collision_report,
    "column_null_profile": audits.column_null_profile,
    "customer_identity_clusters": audits.customer_identity_clusters,
    "apply_tier_edits": edits.apply_tier_edits,
    "apply_status_edits": edits.apply_status_edits,
    "edits_overwritten_by_publish": edits.edits_overwritten_by_publish,
    "rejected_tier_edits": edits.rejected_tier_edits,
    "rejected_status_edits": edits.rejected_status_edits,
    "total_revenue": dashboard.total_revenue,
    "orders_by_status": dashboard.orders_by_status,
    "tier_breakdown": dashboard.tier_breakdown,
    "entity_counts": dashboard.entity_counts,
    "nearest_warehouse": shipping.nearest_warehouse,
    "canonical_money_text": sales.canonical_money_text,
    "increment_stats": publish.increment_stats,
    "delivery_promise_kept": shipping.delivery_promise_kept,
    "malformed_line_report": landing.malformed_line_report,
    "field_first_seen": landing.field_first_seen,
    "field_type_conflicts": landing.field_type_conflicts,
    "duplicate_file_detection": landing.duplicate_file_detection,
    "enrich_orders_shipping": shipping.enrich_orders_shipping,
    "shipping_distances": shipping.shipping_distances,
    "warehouse_shipping_summary": shipping.warehouse_shipping_summary,
    "warehouse_load_share": shipping.warehouse_load_share,
    "distance_band_histogram": shipping.distance_band_histogram,
    "shipping_estimate_drift": shipping.shipping_estimate_drift,
    "export_csv": exports.export_csv,
    "export_json_array": exports.export_json_array,
    "publish_serving_tables": publish.publish_serving_tables,
    "migrate_add_columns": publish.migrate_legacy_tables,
    "serving_tables_by_name": publish.serving_tables_by_name,
    "serving_store_history": publish.serving_store_history,
    "backfill_order_shipping": backfill.backfill_order_shipping,
    "published_text_search": publish.published_text_search,
    "validate_entities": validation.validate_entities,
    "warehouse_closure_impact": shipping.warehouse_closure_impact,
    "generated_dataset_summary": stand_in.generated_dataset_summary,
}

ORDERED = {"product_categories", "dashboard_snapshot", "orders_by_status", "tier_breakdown",
           
           
           "top_customers_by_revenue", "top_products_by_units"}

WITH_SQL = sorted(n for n in QUERIES if (SQL_DIR / f"{n}.sql").exists())


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    df = QUERIES[name](spark, tables_dir)
    expected = duckdb_rows(reference_sql(name), tables_dir)
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
