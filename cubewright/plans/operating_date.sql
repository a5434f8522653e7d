SELECT sales_item_key, item_updated_at_ts, status, {{booking_day}} AS operating_dt
FROM sales_order_item_accum_facts
