WITH customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
)
SELECT customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name, email, phone,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN '—'
    ELSE printf('%.2f', latitude) || ', ' || printf('%.2f', longitude) END AS location,
  try_cast(registration_date AS DATE) AS registration_date, customer_tier
FROM customers_cur
WHERE lower(customer_tier) = lower('Gold')
  AND (first_name ILIKE '%an%' OR last_name ILIKE '%an%' OR email ILIKE '%an%')
ORDER BY customer_id
