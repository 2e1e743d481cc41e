WITH o AS (SELECT order_id, customer_id, product_id, warehouse_id FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1),
c AS (SELECT DISTINCT customer_id FROM bronze_customers),
p AS (SELECT DISTINCT product_id FROM bronze_products),
w AS (SELECT DISTINCT warehouse_id FROM bronze_warehouses),
flags AS (
  SELECT o.order_id,
    o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM c) AS missing_customer,
    o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM p) AS missing_product,
    o.warehouse_id IS NOT NULL AND o.warehouse_id NOT IN (SELECT warehouse_id FROM w) AS missing_warehouse
  FROM o
)
SELECT * FROM flags WHERE missing_customer OR missing_product OR missing_warehouse
