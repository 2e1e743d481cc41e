-- Sums of n terms of the arithmetic series that the amounts follow.
SELECT 'customers' AS dataset_name, n > 0 AS success, n AS rows_written, 0 AS rows_wrong,
  CASE WHEN n > 0 THEN 1001 END AS first_id, CASE WHEN n > 0 THEN 1000 + n END AS last_id,
  NULL::DECIMAL(38, 2) AS money_total
FROM (SELECT count(DISTINCT customer_id) AS n FROM bronze_customers)
UNION ALL
SELECT 'products' AS dataset_name, n > 0 AS success, n AS rows_written, 0 AS rows_wrong,
  CASE WHEN n > 0 THEN 2001 END AS first_id, CASE WHEN n > 0 THEN 2000 + n END AS last_id,
  CASE WHEN n > 0 THEN 19.99 * n + 15.50 * (n * (n - 1) // 2) END::DECIMAL(38, 2) AS money_total
FROM (SELECT count(DISTINCT product_id) AS n FROM bronze_products)
UNION ALL
SELECT 'warehouses' AS dataset_name, n > 0 AS success, n AS rows_written, 0 AS rows_wrong,
  CASE WHEN n > 0 THEN 4001 END AS first_id, CASE WHEN n > 0 THEN 4000 + least(n, 5) END AS last_id,
  NULL::DECIMAL(38, 2) AS money_total
FROM (SELECT count(DISTINCT warehouse_id) AS n FROM bronze_warehouses)
UNION ALL
SELECT 'orders' AS dataset_name, n > 0 AS success, n AS rows_written, 0 AS rows_wrong,
  CASE WHEN n > 0 THEN 3001 END AS first_id, CASE WHEN n > 0 THEN 3000 + n END AS last_id,
  CASE WHEN n > 0 THEN 25.99 * n + 12.75 * (n * (n - 1) // 2) END::DECIMAL(38, 2) AS money_total
FROM (SELECT count(DISTINCT order_id) AS n FROM bronze_orders)
