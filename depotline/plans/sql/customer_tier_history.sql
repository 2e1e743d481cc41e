WITH v AS (
  SELECT customer_id, _ingest_timestamp, customer_tier FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, _ingest_timestamp ORDER BY _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(customer_tier) OVER w AS prev, row_number() OVER w AS pos FROM v
  WINDOW w AS (PARTITION BY customer_id ORDER BY _ingest_timestamp)
), periods AS (SELECT * FROM marked WHERE pos = 1 OR prev IS DISTINCT FROM customer_tier)
SELECT customer_id, _ingest_timestamp AS valid_from,
  lead(_ingest_timestamp) OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp) AS valid_to,
  customer_tier,
  lead(_ingest_timestamp) OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp) IS NULL AS is_current
FROM periods
