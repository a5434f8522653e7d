SELECT sales_item_key, item_updated_at_ts, {{defaulted_amounts}}
FROM sales_order_item_accum_facts
