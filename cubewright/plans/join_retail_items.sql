SELECT sales_item_key, item_updated_at_ts, client_key
FROM sales_order_item_accum_facts
LEFT JOIN retail_app_order_items ON item_key = sales_item_key
