WITH orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
), products_cur AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    description DESC NULLS LAST, stock_quantity DESC NULLS LAST, brand DESC NULLS LAST,
    rating DESC NULLS LAST, weight_kg DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), warehouses_cur AS (
  SELECT * FROM bronze_warehouses
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), rev AS (
  SELECT count(*) AS n, coalesce(sum(coalesce(try_cast(regexp_extract(regexp_replace(coalesce(o.total_amount, ''), '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6))), 0)::DECIMAL(38,6) AS amount FROM orders_cur o
), parts AS (
  SELECT 0 AS sec, 0 AS pos, 'entity' AS section, 'customers' AS label, (SELECT count(*) FROM customers_cur) AS n, NULL::INTEGER AS share_pct, NULL::DECIMAL(38,6) AS amount
  UNION ALL SELECT 0, 1, 'entity', 'products', (SELECT count(*) FROM products_cur), NULL, NULL
  UNION ALL SELECT 0, 2, 'entity', 'warehouses', (SELECT count(*) FROM warehouses_cur), NULL, NULL
  UNION ALL SELECT 0, 3, 'entity', 'orders', (SELECT count(*) FROM orders_cur), NULL, NULL
  UNION ALL SELECT 1, 0, 'revenue',
    CASE WHEN round(amount, 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(amount, 2))),
    n, NULL, amount FROM rev
  UNION ALL SELECT 2, min(order_id), 'status', status, count(*), NULL, NULL FROM orders_cur GROUP BY status
  UNION ALL SELECT 3, min(customer_id), 'tier', customer_tier, count(*),
    floor(count(*)::DOUBLE / greatest((SELECT count(*) FROM customers_cur), 1)::DOUBLE * 100 + 0.5)::INTEGER, NULL
  FROM customers_cur GROUP BY customer_tier
)
SELECT section, label, n::BIGINT AS n, share_pct, amount FROM parts ORDER BY sec, pos
