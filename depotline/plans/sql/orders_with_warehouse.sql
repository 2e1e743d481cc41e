WITH orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), warehouses_cur AS (
  SELECT * FROM bronze_warehouses
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
)
SELECT o.order_id, o.customer_id, o.product_id, try_cast(o.order_date AS DATE) AS order_date,
  o.quantity::INTEGER AS quantity, o.total_amount, o.status, o.shipping_address, o.warehouse_id,
  o.estimated_transit_days::INTEGER AS estimated_transit_days,
  try_cast(o.estimated_delivery_date AS DATE) AS estimated_delivery_date, o._ingest_timestamp,
  w.name AS warehouse_name, w.city AS warehouse_city
FROM orders_cur o LEFT JOIN warehouses_cur w ON w.warehouse_id = o.warehouse_id
ORDER BY o.order_id
