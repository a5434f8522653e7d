SELECT sales_item_key, item_updated_at_ts, status, ({{is_sold}})::INTEGER AS NIS_Value
FROM sales_order_item_accum_facts
