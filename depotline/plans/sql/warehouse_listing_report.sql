WITH w AS (
  SELECT * FROM bronze_warehouses
  QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST,
    latitude DESC NULLS LAST, longitude DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
)
SELECT warehouse_id, name, coalesce(city, '') || ', ' || coalesce(state, '') AS place, postal_code,
  CASE WHEN latitude IS NULL THEN '—' ELSE printf('%.4f', latitude) END AS latitude_text,
  CASE WHEN longitude IS NULL THEN '—' ELSE printf('%.4f', longitude) END AS longitude_text
FROM w ORDER BY warehouse_id
