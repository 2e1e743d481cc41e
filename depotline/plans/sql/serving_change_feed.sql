WITH mark AS (SELECT max(last_ingest_timestamp) AS t FROM publish_marks WHERE dataset_name = 'orders'),
before AS (SELECT b.* FROM bronze_orders b, mark WHERE b._ingest_timestamp <= mark.t QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1),
after AS (SELECT b.* FROM bronze_orders b, mark WHERE mark.t IS NULL OR b._ingest_timestamp > mark.t QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1)
SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'insert' ELSE 'update' END AS action,
  b.status AS old_status, a.status AS new_status,
  b.order_id IS NULL OR NOT (
    a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.product_id IS NOT DISTINCT FROM b.product_id
    AND a.order_date IS NOT DISTINCT FROM b.order_date AND a.quantity IS NOT DISTINCT FROM b.quantity
    AND a.total_amount IS NOT DISTINCT FROM b.total_amount AND a.status IS NOT DISTINCT FROM b.status
    AND a.shipping_address IS NOT DISTINCT FROM b.shipping_address
    AND a.warehouse_id IS NOT DISTINCT FROM b.warehouse_id
    AND a.estimated_transit_days IS NOT DISTINCT FROM b.estimated_transit_days
    AND a.estimated_delivery_date IS NOT DISTINCT FROM b.estimated_delivery_date) AS changed
FROM after a LEFT JOIN before b USING (order_id)
