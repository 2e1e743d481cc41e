WITH stamps AS (
  SELECT _source_file, _ingest_timestamp FROM bronze_orders
  UNION ALL SELECT _source_file, _ingest_timestamp FROM bronze_customers
  UNION ALL SELECT _source_file, _ingest_timestamp FROM bronze_products
  UNION ALL SELECT _source_file, _ingest_timestamp FROM bronze_warehouses
), per AS (
  SELECT _source_file, (min(_ingest_timestamp) AT TIME ZONE 'UTC')::DATE AS first_ingest, count(*)::BIGINT AS rows,
    try_cast(regexp_extract(_source_file, '/landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 1) || '-' ||
      regexp_extract(_source_file, '/landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 2) || '-' ||
      regexp_extract(_source_file, '/landing/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/', 3) AS DATE) AS folder_date
  FROM stamps GROUP BY _source_file
)
SELECT regexp_extract(_source_file, '/landing/([^/]+)/', 1) AS dataset, _source_file, folder_date, first_ingest,
  (first_ingest - folder_date)::INTEGER AS lag_days, rows
FROM per WHERE first_ingest > folder_date
