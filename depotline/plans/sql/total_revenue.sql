WITH orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), t AS (SELECT count(*)::BIGINT AS orders, coalesce(sum(coalesce(try_cast(regexp_extract(regexp_replace(coalesce(total_amount, ''), '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6))), 0)::DECIMAL(38,6) AS revenue FROM orders_cur)
SELECT orders, revenue,
  CASE WHEN round(revenue, 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(revenue, 2))) AS revenue_text
FROM t
