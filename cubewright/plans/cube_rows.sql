-- The cube rows of every run in a preceding `runs (run_name, since, until, aged_to, clock)`.
WITH days AS ({{day_numbers}}),
matched AS (
    FROM ({{matched_facts}}) JOIN runs ON item_updated_at_dt BETWEEN since::DATE AND until::DATE
)
SELECT run_name, {{cube_columns}}
FROM (
    SELECT matched.* EXCLUDE (price, shipping_fees, original_shipping_fees, mobile_order),
           {{renamed_columns}},
           {{classified_columns}},
           {{holiday_lead_time_columns}},
           {{weekend_lead_time_columns}},
           {{age_columns}},
           clock::TIMESTAMP AS last_refresh_time
    FROM matched
    {{milestone_days}}
    JOIN days as_of ON as_of.day = aged_to::DATE
)
