WITH customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
)
SELECT customer_id, first_name, last_name, email, phone, address, try_cast(registration_date AS DATE) AS registration_date,
  customer_tier, latitude::DECIMAL(9,6) AS latitude, longitude::DECIMAL(9,6) AS longitude
FROM customers_cur
