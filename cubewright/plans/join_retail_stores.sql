SELECT sales_item_key, item_updated_at_ts, client_key, store_key, store_name, in_store
FROM sales_order_item_accum_facts
LEFT JOIN ({{store_paths}}) ON item_key = sales_item_key
