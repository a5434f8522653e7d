SELECT sales_item_key, item_updated_at_ts, sla_max_days AS customer_sla,
       {{seller_days}} AS seller_sla
FROM sales_order_item_accum_facts
