SELECT 'customers' AS entity, count(DISTINCT customer_id)::BIGINT AS n FROM bronze_customers
UNION ALL SELECT 'products', count(DISTINCT product_id)::BIGINT FROM bronze_products
UNION ALL SELECT 'warehouses', count(DISTINCT warehouse_id)::BIGINT FROM bronze_warehouses
UNION ALL SELECT 'orders', count(DISTINCT order_id)::BIGINT FROM bronze_orders
