SELECT sales_item_key, item_updated_at_ts, TIMESTAMP '2023-07-05 06:00:00' AS last_refresh_time
FROM sales_order_item_accum_facts
