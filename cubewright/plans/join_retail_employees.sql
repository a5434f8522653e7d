SELECT sales_item_key, item_updated_at_ts, client_key, store_key
FROM ({{join_retail_items}})
LEFT JOIN retail_app_employees USING (client_key)
