-- The actual and baseline numbers that stand beside the demand forecast.
SELECT commercial_cat,
       day::DATE AS forecast_dt,
       count(*) FILTER (item_created_at_dt = day) AS actual_items,
       count(*) FILTER (item_created_at_dt BETWEEN '2023-05-04' AND '2023-05-31') / 28
           AS baseline_items
FROM ({{described_items}}),
     generate_series(DATE '2023-06-01', DATE '2023-06-28', INTERVAL 1 DAY) horizon (day)
WHERE commercial_cat IS NOT NULL
GROUP BY 1, 2
HAVING min(item_created_at_dt) < DATE '2023-06-01'
