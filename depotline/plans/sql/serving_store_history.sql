WITH stamped AS (
  SELECT 'customers' AS dataset_name, customer_id AS id, _ingest_timestamp AS stamp FROM bronze_customers
  UNION ALL
  SELECT 'products' AS dataset_name, product_id AS id, _ingest_timestamp AS stamp FROM bronze_products
  UNION ALL
  SELECT 'warehouses' AS dataset_name, warehouse_id AS id, _ingest_timestamp AS stamp FROM bronze_warehouses
  UNION ALL
  SELECT 'orders' AS dataset_name, order_id AS id, _ingest_timestamp AS stamp FROM bronze_orders
), months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS commit_no
  FROM (SELECT DISTINCT date_trunc('month', stamp) AS month FROM stamped WHERE stamp IS NOT NULL)
), commits AS (
  SELECT * FROM months CROSS JOIN (SELECT DISTINCT dataset_name FROM stamped)
)
SELECT commit_no::INTEGER AS commit_no, c.dataset_name, max(stamp) AS last_ingest_timestamp,
  count(DISTINCT id) FILTER (date_trunc('month', stamp) = month) AS rows_published, count(DISTINCT id) AS table_rows
FROM commits c LEFT JOIN stamped s ON s.dataset_name = c.dataset_name AND date_trunc('month', stamp) <= month
GROUP BY commit_no, c.dataset_name
