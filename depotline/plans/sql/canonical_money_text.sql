WITH orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), products_cur AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    description DESC NULLS LAST, stock_quantity DESC NULLS LAST, brand DESC NULLS LAST,
    rating DESC NULLS LAST, weight_kg DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), both_texts AS (
  SELECT 'orders' AS source, order_id AS id, total_amount AS money_text FROM orders_cur
  UNION ALL SELECT 'products', product_id, price FROM products_cur
), valued AS (
  SELECT *, coalesce(try_cast(regexp_extract(regexp_replace(coalesce(money_text, ''), '[^0-9.\-]', '', 'g'),
    '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6)) AS v FROM both_texts
)
SELECT source, id, money_text,
  CASE WHEN round(v, 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(v, 2))) AS canonical
FROM valued
