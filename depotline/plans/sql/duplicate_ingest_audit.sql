SELECT order_id, _source_file, count(*)::BIGINT AS rows, count(DISTINCT _ingest_timestamp)::BIGINT AS stamps,
  count(DISTINCT (customer_id, product_id, order_date, quantity, total_amount, status, shipping_address,
    warehouse_id, estimated_transit_days, estimated_delivery_date, coupon))::BIGINT AS payloads,
  (count(*) - count(DISTINCT (customer_id, product_id, order_date, quantity, total_amount, status,
    shipping_address, warehouse_id, estimated_transit_days, estimated_delivery_date, coupon,
    _ingest_timestamp, _ingest_run_date)))::BIGINT AS exact_copies
FROM bronze_orders GROUP BY order_id, _source_file HAVING count(*) > 1
