WITH names(dataset_name) AS (VALUES ('customers'), ('products'), ('warehouses'), ('orders')),
rows AS (
  SELECT 'customers' AS dataset_name, customer_id AS k, _ingest_timestamp AS ts FROM bronze_customers
  UNION ALL SELECT 'products', product_id, _ingest_timestamp FROM bronze_products
  UNION ALL SELECT 'warehouses', warehouse_id, _ingest_timestamp FROM bronze_warehouses
  UNION ALL SELECT 'orders', order_id, _ingest_timestamp FROM bronze_orders
), marked AS (
  SELECT n.dataset_name, m.last_ingest_timestamp AS mark FROM names n LEFT JOIN publish_marks m USING (dataset_name)
), inc AS (
  SELECT r.* FROM rows r JOIN marked m USING (dataset_name) WHERE m.mark IS NULL OR r.ts > m.mark
)
SELECT m.dataset_name, count(DISTINCT i.k)::BIGINT AS keys, coalesce(max(i.ts), any_value(m.mark)) AS next_mark
FROM marked m LEFT JOIN inc i USING (dataset_name) GROUP BY m.dataset_name
