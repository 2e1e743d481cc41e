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
), orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), placed AS (
  SELECT *, regexp_extract(address, ', ([^,]+, [A-Za-z]{2}) [0-9]{5}\s*$', 1) AS place,
    latitude IS NOT NULL AND longitude IS NOT NULL AS known
  FROM customers_cur
), cities AS (
  SELECT place, avg(latitude) AS lat, avg(longitude) AS lon FROM placed WHERE known AND place <> '' GROUP BY place
), located AS (
  SELECT customer_id, customer_tier, CASE WHEN known THEN 'coordinates' ELSE 'city' END AS located_by,
    CASE WHEN known THEN latitude ELSE lat END::DOUBLE AS lat, CASE WHEN known THEN longitude ELSE lon END::DOUBLE AS lon
  FROM placed LEFT JOIN cities USING (place) WHERE known OR lat IS NOT NULL
), pairs AS (
  SELECT c.customer_id, c.customer_tier, c.located_by, s.warehouse_id,
    2 * 3958.8 * asin(least(1.0, sqrt(pow(sin(radians(s.latitude - c.lat) / 2), 2)
      + cos(radians(c.lat)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c.lon) / 2), 2)))) AS miles
  FROM located c, warehouses_cur s WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
), nearest AS (
  SELECT *, least(7, floor(miles / 450)::INTEGER + 1) AS base_days FROM pairs
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY miles, warehouse_id) = 1
), days AS (
  SELECT *, CASE WHEN regexp_replace(customer_tier, '^[ \t]+|[ \t]+$', '', 'g') IN ('Gold', 'Platinum')
    THEN greatest(1, base_days - 1) ELSE base_days END::INTEGER AS days
  FROM nearest
)
SELECT o.order_id, n.warehouse_id, n.days AS estimated_transit_days,
  (try_cast(o.order_date AS DATE) + n.days)::DATE AS estimated_delivery_date, n.located_by
FROM orders_cur o LEFT JOIN days n USING (customer_id)
WHERE o.warehouse_id IS NULL
