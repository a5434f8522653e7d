SELECT sales_item_key, item_updated_at_ts, {{platform_label}} AS mobile_order
FROM sales_order_item_accum_facts
