WITH customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
), warehouses_cur AS (
  SELECT * FROM bronze_warehouses
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), sites AS (SELECT warehouse_id, latitude AS lat, longitude AS lon FROM warehouses_cur
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), pairs AS (
  SELECT c.customer_id, s.warehouse_id,
    3958.8 * (2 * asin(least(1.0, sqrt(
      sin(radians(s.lat - c.latitude) / 2) * sin(radians(s.lat - c.latitude) / 2)
      + cos(radians(c.latitude)) * cos(radians(s.lat))
        * (sin(radians(s.lon - c.longitude) / 2) * sin(radians(s.lon - c.longitude) / 2)))))) AS miles
  FROM customers_cur c, sites s WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
), nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY miles, warehouse_id) = 1
), shipping AS (
  SELECT c.customer_id, c.customer_tier, n.warehouse_id AS nearest_id, n.miles,
    CASE WHEN n.miles IS NOT NULL THEN least(7, floor(n.miles / 450)::INTEGER + 1) END AS base_days
  FROM customers_cur c LEFT JOIN nearest n USING (customer_id)
), shipping_days AS (
  SELECT *, CASE WHEN regexp_replace(customer_tier, '^[ \t]+|[ \t]+$', '', 'g') IN ('Gold', 'Platinum')
    AND base_days IS NOT NULL
    THEN greatest(1, base_days - 1) ELSE base_days END AS days FROM shipping
)
SELECT base_days::INTEGER AS base_days, count(*)::BIGINT AS customers, avg(miles) AS avg_miles
FROM shipping GROUP BY base_days
