WITH days AS (
  SELECT DISTINCT (_ingest_timestamp AT TIME ZONE 'UTC')::DATE AS day FROM (
    SELECT _ingest_timestamp FROM bronze_customers UNION ALL SELECT _ingest_timestamp FROM bronze_products
    UNION ALL SELECT _ingest_timestamp FROM bronze_warehouses UNION ALL SELECT _ingest_timestamp FROM bronze_orders)
), orders_held AS (
  SELECT day, status, coalesce(try_cast(regexp_extract(regexp_replace(coalesce(total_amount, ''), '[^0-9.\-]', '', 'g'),
      '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6)) AS worth
  FROM days JOIN bronze_orders ON (_ingest_timestamp AT TIME ZONE 'UTC')::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), customers_held AS (
  SELECT day, customer_tier
  FROM days JOIN bronze_customers ON (_ingest_timestamp AT TIME ZONE 'UTC')::DATE <= day
  QUALIFY row_number() OVER (PARTITION BY day, customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
), figures AS (
  SELECT day, 'entity' AS section, 'orders' AS label, (SELECT count(*) FROM orders_held o WHERE o.day = days.day) AS n, NULL::DECIMAL(38,6) AS amount FROM days
  UNION ALL SELECT day, 'entity', 'customers', (SELECT count(*) FROM customers_held c WHERE c.day = days.day), NULL FROM days
  UNION ALL SELECT day, 'entity', 'products', (SELECT count(DISTINCT product_id) FROM bronze_products p WHERE (p._ingest_timestamp AT TIME ZONE 'UTC')::DATE <= days.day), NULL FROM days
  UNION ALL SELECT day, 'entity', 'warehouses', (SELECT count(DISTINCT warehouse_id) FROM bronze_warehouses w WHERE (w._ingest_timestamp AT TIME ZONE 'UTC')::DATE <= days.day), NULL FROM days
  UNION ALL SELECT day, 'revenue', NULL, (SELECT count(*) FROM orders_held o WHERE o.day = days.day),
    (SELECT coalesce(sum(worth), 0) FROM orders_held o WHERE o.day = days.day)::DECIMAL(38,6) FROM days
  UNION ALL SELECT day, 'status', status, count(*), NULL FROM orders_held GROUP BY day, status
  UNION ALL SELECT day, 'tier', customer_tier, count(*), NULL FROM customers_held GROUP BY day, customer_tier
)
SELECT day, section, label, n::BIGINT AS n, amount FROM figures
