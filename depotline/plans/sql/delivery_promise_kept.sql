WITH cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), delivered AS (
  SELECT order_id, min(_ingest_timestamp) AS delivered_at FROM bronze_orders
  WHERE status = 'Delivered' GROUP BY order_id
), dated AS (
  SELECT c.warehouse_id, (d.delivered_at AT TIME ZONE 'UTC')::DATE AS delivered_on,
    try_cast(c.estimated_delivery_date AS DATE) AS promised
  FROM cur c JOIN delivered d USING (order_id)
), late AS (
  SELECT *, (delivered_on - promised) AS days_late FROM dated WHERE promised IS NOT NULL
)
SELECT warehouse_id, count(*)::BIGINT AS delivered_orders, count(*) FILTER (WHERE days_late > 0)::BIGINT AS late_orders,
  avg(greatest(days_late, 0))::DOUBLE AS mean_days_late, max(days_late)::INTEGER AS max_days_late
FROM late GROUP BY warehouse_id
