SELECT sales_item_key, item_updated_at_ts, sku, item_created_at_dt,
       legacy.commission_rate AS legacy_rate, legacy.subsidy_amount AS legacy_subsidy,
       sub_start_date, sub_end_date, dated.commission_rate, dated.subsidy_amount
FROM ({{join_effective_terms}}) dated
LEFT JOIN comm_sub_old legacy ON id = sales_item_key
