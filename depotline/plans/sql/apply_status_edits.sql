WITH o AS (SELECT order_id, status FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1),
e AS (
  SELECT order_id, requested_at, edit_id,
    CASE WHEN json_type(body, '$.status') = 'NULL' THEN NULL
         WHEN json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status')
         ELSE json_extract(body, '$.status')::VARCHAR END AS value
  FROM status_edits
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'status')
), latest AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY requested_at DESC, edit_id DESC) = 1
)
SELECT o.order_id, CASE WHEN l.order_id IS NOT NULL THEN l.value ELSE o.status END AS status
FROM o LEFT JOIN latest l USING (order_id)
