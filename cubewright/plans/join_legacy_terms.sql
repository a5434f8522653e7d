SELECT sales_item_key, item_updated_at_ts,
       commission_rate AS legacy_rate, subsidy_amount AS legacy_subsidy
FROM sales_order_item_accum_facts
LEFT JOIN comm_sub_old ON id = sales_item_key
