SELECT sales_item_key, item_updated_at_ts, seller_key, shipping_by,
       {{module_code}} AS shipping_by_module
FROM sales_order_item_accum_facts
