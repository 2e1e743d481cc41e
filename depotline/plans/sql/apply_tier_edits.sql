WITH c AS (SELECT customer_id, customer_tier FROM bronze_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1),
e AS (
  SELECT customer_id, requested_at, edit_id,
    CASE WHEN json_type(body, '$.customer_tier') = 'NULL' THEN NULL
         WHEN json_type(body, '$.customer_tier') = 'VARCHAR' THEN json_extract_string(body, '$.customer_tier')
         ELSE json_extract(body, '$.customer_tier')::VARCHAR END AS value
  FROM tier_edits
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'customer_tier')
), latest AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, edit_id DESC) = 1
)
SELECT c.customer_id, CASE WHEN l.customer_id IS NOT NULL THEN l.value ELSE c.customer_tier END AS customer_tier
FROM c LEFT JOIN latest l USING (customer_id)
