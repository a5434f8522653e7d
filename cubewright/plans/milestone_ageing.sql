WITH days AS ({{day_numbers}})
SELECT sales_item_key, item_updated_at_ts, {{age_columns}}
FROM sales_order_item_accum_facts
{{milestone_days}}
JOIN days as_of ON as_of.day = DATE '2023-06-01'
