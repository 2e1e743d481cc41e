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
), coded AS (
  SELECT *, upper(regexp_replace(coupon, '^\s+|\s+$', '', 'g')) AS code FROM orders_val
)
SELECT code, count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
  sum(amount)::DECIMAL(38,6) AS revenue
FROM coded WHERE code IS NOT NULL AND length(code) > 0 GROUP BY code
