SELECT customer_id, count(*)::DOUBLE AS est_rows FROM bronze_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_orders)
