WITH v AS (SELECT order_id, _ingest_timestamp, status FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id, _ingest_timestamp ORDER BY _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1),
marked AS (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS pos FROM v
  WINDOW w AS (PARTITION BY order_id ORDER BY _ingest_timestamp)
)
SELECT order_id,
  list(status ORDER BY _ingest_timestamp) FILTER (WHERE pos = 1 OR prev IS DISTINCT FROM status) AS statuses,
  min(_ingest_timestamp) AS first_seen, max(_ingest_timestamp) AS last_seen, count(*)::INTEGER AS versions
FROM marked GROUP BY order_id
