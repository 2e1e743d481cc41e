WITH o AS (SELECT order_id, customer_id, try_cast(order_date AS DATE) AS order_day FROM bronze_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1),
c AS (SELECT * FROM bronze_customers),
now AS (SELECT customer_id, customer_tier FROM bronze_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1),
at_order AS (
  SELECT o.order_id, c.customer_tier FROM o JOIN c
    ON c.customer_id = o.customer_id AND c._ingest_timestamp < (o.order_day + 1)::TIMESTAMP AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c._ingest_timestamp DESC, c._source_file DESC,
    c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.email DESC NULLS LAST, c.phone DESC NULLS LAST,
    c.address DESC NULLS LAST, c.latitude DESC NULLS LAST, c.longitude DESC NULLS LAST,
    c.registration_date DESC NULLS LAST, c.customer_tier DESC NULLS LAST, c.loyalty_points DESC NULLS LAST,
    c._ingest_run_date DESC NULLS LAST) = 1
)
SELECT o.order_id, o.customer_id, o.order_day AS order_date, at_order.customer_tier AS tier_at_order,
  now.customer_tier AS tier_now
FROM o LEFT JOIN at_order USING (order_id) LEFT JOIN now ON now.customer_id = o.customer_id
