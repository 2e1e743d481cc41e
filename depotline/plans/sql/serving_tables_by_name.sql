WITH newest AS (
  SELECT 'customers' AS name, 11 AS columns, count(DISTINCT customer_id) AS keys, max(_ingest_timestamp) AS stamp FROM bronze_customers
  UNION ALL
  SELECT 'products' AS name, 9 AS columns, count(DISTINCT product_id) AS keys, max(_ingest_timestamp) AS stamp FROM bronze_products
  UNION ALL
  SELECT 'warehouses' AS name, 8 AS columns, count(DISTINCT warehouse_id) AS keys, max(_ingest_timestamp) AS stamp FROM bronze_warehouses
  UNION ALL
  SELECT 'orders' AS name, 12 AS columns, count(DISTINCT order_id) AS keys, max(_ingest_timestamp) AS stamp FROM bronze_orders
), marks AS (
  SELECT name, greatest(stamp, last_ingest_timestamp) AS mark
  FROM newest LEFT JOIN publish_marks ON dataset_name = name
)
SELECT name AS table_name, columns AS column_count, keys AS row_count, stamp AS newest FROM newest
UNION ALL
SELECT 'ingestion_watermark', 3, count(mark), max(mark) FROM marks
