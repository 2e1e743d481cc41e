WITH RECURSIVE c AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    address DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    registration_date DESC NULLS LAST, customer_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
    _ingest_run_date DESC NULLS LAST) = 1
), keyed AS (
  SELECT customer_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM c
  WHERE length(regexp_replace(email, '^\s+|\s+$', '', 'g')) > 0
  UNION ALL
  SELECT customer_id, 'p:' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM c
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
), edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM keyed a JOIN keyed b USING (k)
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS customer_id, min(dst) AS cluster_id, count(DISTINCT dst)::BIGINT AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
