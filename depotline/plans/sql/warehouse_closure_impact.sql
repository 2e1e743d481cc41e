WITH customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, registration_date DESC NULLS LAST,
    customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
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
), sites AS (
  SELECT warehouse_id, latitude AS lat, longitude AS lon FROM warehouses_cur
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), ranked AS (
  SELECT c.customer_id, s.warehouse_id,
    3958.8 * (2 * asin(least(1.0, sqrt(
      sin(radians(s.lat - c.latitude) / 2) * sin(radians(s.lat - c.latitude) / 2)
      + cos(radians(c.latitude)) * cos(radians(s.lat))
        * (sin(radians(s.lon - c.longitude) / 2) * sin(radians(s.lon - c.longitude) / 2)))))) AS miles,
    regexp_replace(coalesce(c.customer_tier, ''), '^[ \t]+|[ \t]+$', '', 'g') IN ('Gold', 'Platinum') AS premium,
    row_number() OVER (PARTITION BY c.customer_id ORDER BY miles, s.warehouse_id) AS place
  FROM customers_cur c, sites s WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
), timed AS (
  SELECT *, least(7, floor(miles / 450)::BIGINT + 1) AS base,
    CASE WHEN premium THEN greatest(1, base - 1) ELSE base END AS days
  FROM ranked WHERE place <= 2
), moved AS (
  SELECT a.customer_id, a.warehouse_id, b.days - a.days AS more_days, b.miles - a.miles AS more_miles
  FROM timed a LEFT JOIN timed b ON b.customer_id = a.customer_id AND b.place = 2 WHERE a.place = 1
), impact AS (
  SELECT moved.warehouse_id, count(*) AS orders, count(*) FILTER (more_days > 0) AS slower_orders,
    sum(more_days) AS extra_days, sum(more_miles) AS extra_miles
  FROM orders_cur JOIN moved USING (customer_id) GROUP BY ALL
)
SELECT s.warehouse_id, coalesce(i.orders, 0) AS orders,
  CASE WHEN n > 1 THEN coalesce(slower_orders, 0) END AS slower_orders,
  CASE WHEN n > 1 THEN coalesce(extra_days, 0) END::BIGINT AS extra_days,
  CASE WHEN n > 1 THEN coalesce(extra_miles, 0) END::DOUBLE AS extra_miles
FROM sites s CROSS JOIN (SELECT count(*) AS n FROM sites) LEFT JOIN impact i ON i.warehouse_id = s.warehouse_id
