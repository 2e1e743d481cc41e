SELECT 'bronze_orders' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'order_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(order_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'quantity' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE quantity IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'total_amount' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE total_amount IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(total_amount, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'status' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE status IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(status, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'shipping_address' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE shipping_address IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(shipping_address, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'warehouse_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'estimated_transit_days' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE estimated_transit_days IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'estimated_delivery_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE estimated_delivery_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(estimated_delivery_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, 'coupon' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE coupon IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(coupon, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, '_source_file' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _source_file IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_source_file, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, '_ingest_timestamp' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_timestamp IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_orders' AS table_name, '_ingest_run_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_run_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_ingest_run_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_orders
UNION ALL
SELECT 'bronze_customers' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'first_name' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(first_name, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'last_name' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(last_name, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'email' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE email IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(email, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'phone' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE phone IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(phone, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'address' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE address IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(address, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'latitude' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'longitude' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'registration_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE registration_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(registration_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'customer_tier' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE customer_tier IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(customer_tier, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, 'loyalty_points' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE loyalty_points IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, '_source_file' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _source_file IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_source_file, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, '_ingest_timestamp' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_timestamp IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_customers' AS table_name, '_ingest_run_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_run_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_ingest_run_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_customers
UNION ALL
SELECT 'bronze_products' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'product_name' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE product_name IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(product_name, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'category' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE category IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(category, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'price' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE price IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(price, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'description' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE description IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(description, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'stock_quantity' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE stock_quantity IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'brand' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE brand IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(brand, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'rating' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE rating IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(rating, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, 'weight_kg' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE weight_kg IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, '_source_file' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _source_file IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_source_file, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, '_ingest_timestamp' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_timestamp IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_products' AS table_name, '_ingest_run_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_run_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_ingest_run_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_products
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'warehouse_id' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE warehouse_id IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'name' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE name IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(name, '[ \t]*'))::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'city' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE city IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(city, '[ \t]*'))::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'state' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE state IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(state, '[ \t]*'))::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'postal_code' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE postal_code IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(postal_code, '[ \t]*'))::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'latitude' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE latitude IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, 'longitude' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE longitude IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, '_source_file' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _source_file IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_source_file, '[ \t]*'))::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, '_ingest_timestamp' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_timestamp IS NULL)::BIGINT AS nulls, NULL::BIGINT AS blanks FROM bronze_warehouses
UNION ALL
SELECT 'bronze_warehouses' AS table_name, '_ingest_run_date' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE _ingest_run_date IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE regexp_full_match(_ingest_run_date, '[ \t]*'))::BIGINT AS blanks FROM bronze_warehouses
