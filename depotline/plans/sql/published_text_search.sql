WITH customers_cur AS (
  SELECT * FROM bronze_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST) = 1
), products_cur AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    description DESC NULLS LAST, stock_quantity DESC NULLS LAST, brand DESC NULLS LAST) = 1
)
SELECT 'customers' AS dataset_name, customer_id AS id, [first_name, last_name, email] AS texts
FROM customers_cur
WHERE first_name ILIKE '%son%' OR last_name ILIKE '%son%' OR email ILIKE '%son%'
UNION ALL
SELECT 'products', product_id, [product_name, brand]
FROM products_cur
WHERE product_name ILIKE '%son%' OR brand ILIKE '%son%'
