WITH orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), orders_val AS (
  SELECT *, try_cast(order_date AS DATE) AS order_day,
    coalesce(try_cast(regexp_extract(regexp_replace(coalesce(total_amount, ''), '[^0-9.\-]', '', 'g'),
      '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6)) AS amount
  FROM orders_cur
), dated AS (
  SELECT customer_id, order_day FROM orders_val WHERE order_day IS NOT NULL AND customer_id IS NOT NULL
), gaps AS (
  SELECT customer_id, order_day,
    order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
  FROM dated
)
SELECT customer_id, count(*)::BIGINT AS orders, min(order_day) AS first_order, max(order_day) AS last_order,
  coalesce(max(gap), 0)::INTEGER AS max_gap_days,
  (max(order_day) - min(order_day))::DOUBLE / (count(*) - 1)::DOUBLE AS mean_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
