WITH per AS (
  SELECT order_id, min(_ingest_timestamp) FILTER (WHERE status = 'Pending') AS pending_at,
    min(_ingest_timestamp) FILTER (WHERE status = 'Delivered') AS delivered_at
  FROM bronze_orders GROUP BY order_id
)
SELECT order_id, pending_at, delivered_at,
  (epoch_us(delivered_at) - epoch_us(pending_at))::DOUBLE / 3600000000.0 AS hours
FROM per WHERE pending_at IS NOT NULL AND delivered_at IS NOT NULL AND delivered_at >= pending_at
