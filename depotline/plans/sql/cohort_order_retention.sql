WITH orders_cur AS (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_timestamp DESC, _source_file DESC,
    customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
    quantity DESC NULLS LAST, total_amount DESC NULLS LAST, status DESC NULLS LAST,
    shipping_address DESC NULLS LAST, warehouse_id DESC NULLS LAST,
    estimated_transit_days DESC NULLS LAST, estimated_delivery_date DESC NULLS LAST,
    coupon DESC NULLS LAST, _ingest_run_date DESC NULLS LAST) = 1
), orders_val AS (
  SELECT *, try_cast(order_date AS DATE) AS order_day,
    coalesce(try_cast(regexp_extract(regexp_replace(coalesce(total_amount, ''), '[^0-9.\-]', '', 'g'),
      '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS DECIMAL(28,6)), 0::DECIMAL(28,6)) AS amount
  FROM orders_cur
), months AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_day)::DATE AS month
  FROM orders_val WHERE order_day IS NOT NULL AND customer_id IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month,
  ((year(m.month) - year(c.cohort)) * 12 + month(m.month) - month(c.cohort))::INTEGER AS months_since,
  count(*)::BIGINT AS customers, any_value(s.cohort_size)::BIGINT AS cohort_size
FROM months m JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort)
GROUP BY 1, 2
