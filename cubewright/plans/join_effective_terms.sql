SELECT sales_item_key, item_updated_at_ts, fact.sku, item_created_at_dt, terms.* EXCLUDE (sku)
FROM sales_order_item_accum_facts fact
LEFT JOIN comm_sub terms
    ON terms.sku = fact.sku AND item_created_at_dt BETWEEN sub_start_date AND sub_end_date
