WITH products_cur AS (
  SELECT * FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    description DESC NULLS LAST, stock_quantity DESC NULLS LAST, brand DESC NULLS LAST,
    rating DESC NULLS LAST, weight_kg DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
)
SELECT DISTINCT category FROM products_cur ORDER BY category ASC NULLS LAST
