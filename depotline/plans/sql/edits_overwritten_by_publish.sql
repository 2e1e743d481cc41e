WITH e AS (
  SELECT edit_id, order_id, requested_at,
    CASE WHEN json_type(body, '$.status') = 'NULL' THEN NULL
         WHEN json_type(body, '$.status') = 'VARCHAR' THEN json_extract_string(body, '$.status')
         ELSE json_extract(body, '$.status')::VARCHAR END AS new_status
  FROM status_edits
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'status')
)
SELECT e.edit_id, e.order_id, e.requested_at, any_value(e.new_status) AS new_status,
  min(b._ingest_timestamp) FILTER (WHERE b._ingest_timestamp > e.requested_at) AS overwritten_at
FROM e JOIN bronze_orders b USING (order_id)
GROUP BY e.edit_id, e.order_id, e.requested_at
