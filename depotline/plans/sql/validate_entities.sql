WITH customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, registration_date DESC NULLS LAST,
    customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), products_cur AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, description DESC NULLS LAST,
    stock_quantity DESC NULLS LAST, brand DESC NULLS LAST, rating DESC NULLS LAST, weight_kg DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
), warehouses_cur AS (
  SELECT * FROM bronze_warehouses
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
    total_amount DESC NULLS LAST, status DESC NULLS LAST, shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST, coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
)
SELECT 'customers' AS dataset_name, customer_id AS id, 'customer_tier' AS field, customer_tier::VARCHAR AS value FROM customers_cur
  WHERE NOT coalesce(customer_tier IN ('Bronze', 'Silver', 'Gold', 'Platinum'), false)
UNION ALL
SELECT 'customers' AS dataset_name, customer_id AS id, 'phone' AS field, phone::VARCHAR AS value FROM customers_cur
  WHERE NOT coalesce(regexp_full_match(phone, '\([0-9]{3}\) [0-9]{3}-[0-9]{4}'), false)
UNION ALL
SELECT 'customers' AS dataset_name, customer_id AS id, 'registration_date' AS field, registration_date::VARCHAR AS value FROM customers_cur
  WHERE NOT coalesce(regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(registration_date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31', false)
UNION ALL
SELECT 'products' AS dataset_name, product_id AS id, 'category' AS field, category::VARCHAR AS value FROM products_cur
  WHERE NOT coalesce(category IN ('Electronics', 'Clothing', 'Home & Garden', 'Books', 'Sports', 'Beauty'), false)
UNION ALL
SELECT 'products' AS dataset_name, product_id AS id, 'price' AS field, price::VARCHAR AS value FROM products_cur
  WHERE NOT coalesce(regexp_full_match(price, '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\.[0-9]{2}')
    AND TRY_CAST(regexp_replace(price, '[$,]', '', 'g') AS DECIMAL(38, 6)) BETWEEN 5.99 AND 999.99, false)
UNION ALL
SELECT 'products' AS dataset_name, product_id AS id, 'stock_quantity' AS field, stock_quantity::VARCHAR AS value FROM products_cur
  WHERE NOT coalesce(stock_quantity BETWEEN 0 AND 500, false)
UNION ALL
SELECT 'products' AS dataset_name, product_id AS id, 'rating' AS field, rating::VARCHAR AS value FROM products_cur
  WHERE NOT coalesce(regexp_full_match(rating, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(rating AS DOUBLE) BETWEEN 1 AND 5, false)
UNION ALL
SELECT 'warehouses' AS dataset_name, warehouse_id AS id, 'state' AS field, state::VARCHAR AS value FROM warehouses_cur
  WHERE NOT coalesce(regexp_full_match(state, '[A-Za-z]{2}'), false)
UNION ALL
SELECT 'orders' AS dataset_name, order_id AS id, 'status' AS field, status::VARCHAR AS value FROM orders_cur
  WHERE NOT coalesce(status IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled'), false)
UNION ALL
SELECT 'orders' AS dataset_name, order_id AS id, 'order_date' AS field, order_date::VARCHAR AS value FROM orders_cur
  WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31', false)
UNION ALL
SELECT 'orders' AS dataset_name, order_id AS id, 'quantity' AS field, quantity::VARCHAR AS value FROM orders_cur
  WHERE NOT coalesce(quantity BETWEEN 1 AND 5, false)
UNION ALL
SELECT 'orders' AS dataset_name, order_id AS id, 'total_amount' AS field, total_amount::VARCHAR AS value FROM orders_cur
  WHERE NOT coalesce(regexp_full_match(total_amount, '\$([0-9]+|[0-9]{1,3}(,[0-9]{3})+)\.[0-9]{2}')
    AND TRY_CAST(regexp_replace(total_amount, '[$,]', '', 'g') AS DECIMAL(38, 6)) BETWEEN 5.99 AND 2999.99, false)
