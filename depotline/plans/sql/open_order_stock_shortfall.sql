-- Units of open orders per product against the stock of its current row.
WITH o AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
    total_amount DESC NULLS LAST, status DESC NULLS LAST) = 1
), p AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, description DESC NULLS LAST,
    stock_quantity DESC NULLS LAST) = 1
), n AS (
  SELECT product_id, count(*) AS open_orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS open_units
  FROM o WHERE status IN ('Pending', 'Processing') GROUP BY product_id
)
SELECT n.product_id, open_orders, open_units, stock_quantity,
       CASE WHEN stock_quantity IS NOT NULL THEN greatest(0, open_units - stock_quantity) END AS shortfall
FROM n LEFT JOIN p ON n.product_id = p.product_id
