WITH v AS (
  SELECT product_id, _ingest_timestamp,
    coalesce(try_cast(regexp_extract(regexp_replace(coalesce(price, ''), '[^0-9.\-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6)) AS price_value
  FROM bronze_products
  QUALIFY row_number() OVER (PARTITION BY product_id, _ingest_timestamp ORDER BY _source_file DESC,
    product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
    description DESC NULLS LAST, stock_quantity DESC NULLS LAST, brand DESC NULLS LAST,
    rating DESC NULLS LAST, weight_kg DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), w AS (
  SELECT *, lag(price_value) OVER (PARTITION BY product_id ORDER BY _ingest_timestamp) AS old_value,
    row_number() OVER (PARTITION BY product_id ORDER BY _ingest_timestamp) AS pos
  FROM v
)
SELECT product_id, _ingest_timestamp AS changed_at, old_value, price_value AS new_value
FROM w WHERE pos > 1 AND price_value <> old_value
