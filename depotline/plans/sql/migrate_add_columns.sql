SELECT DISTINCT order_id, NULL::BIGINT AS warehouse_id, NULL::INTEGER AS estimated_transit_days,
  NULL::DATE AS estimated_delivery_date
FROM bronze_orders
