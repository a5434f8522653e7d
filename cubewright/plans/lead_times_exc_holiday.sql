WITH days AS ({{day_numbers}})
SELECT sales_item_key, item_updated_at_ts, {{holiday_lead_time_columns}}
FROM sales_order_item_accum_facts
{{milestone_days}}
