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
), products_cur AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    description DESC NULLS LAST, stock_quantity DESC NULLS LAST, brand DESC NULLS LAST,
    rating DESC NULLS LAST, weight_kg DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), prod_val AS (
  SELECT product_id, price,
    regexp_extract(regexp_replace(coalesce(price, ''), '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS prefix
  FROM products_cur
), ord_val AS (
  SELECT order_id, total_amount,
    regexp_extract(regexp_replace(coalesce(total_amount, ''), '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS prefix
  FROM orders_cur
)
SELECT 'orders' AS source, order_id AS id, total_amount AS money_text,
  coalesce(try_cast(prefix AS DECIMAL(28,6)), 0::DECIMAL(28,6)) AS value, try_cast(prefix AS DECIMAL(28,6)) IS NOT NULL AS parsed
FROM ord_val WHERE total_amount IS NULL OR NOT regexp_full_match(total_amount, '-?\$[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}')
UNION ALL
SELECT 'products', product_id, price,
  coalesce(try_cast(prefix AS DECIMAL(28,6)), 0::DECIMAL(28,6)), try_cast(prefix AS DECIMAL(28,6)) IS NOT NULL
FROM prod_val WHERE price IS NULL OR NOT regexp_full_match(price, '-?\$[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}')
