WITH c AS (SELECT customer_id, email FROM bronze_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1),
k AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM c)
SELECT email_key, count(DISTINCT customer_id)::BIGINT AS customers, list(DISTINCT customer_id ORDER BY customer_id) AS customer_ids
FROM k WHERE email_key IS NOT NULL AND length(email_key) > 0
GROUP BY email_key HAVING count(DISTINCT customer_id) >= 2
