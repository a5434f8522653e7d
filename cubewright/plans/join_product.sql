SELECT sales_item_key, item_updated_at_ts, fact.product_key, product.* EXCLUDE (product_key)
FROM sales_order_item_accum_facts fact
LEFT JOIN product ON product.product_key = fact.product_key
