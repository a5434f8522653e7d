SELECT sales_item_key, item_updated_at_ts, status, price, discount_amount, seller_name, store_name,
       url_key, sales_item_rules_applied, last_dc_status, last_status_sub_reason,
       last_ready_to_ship_dt, last_ready_to_ship_time, rts_to_today_wk
FROM ({{sales_cube}})
