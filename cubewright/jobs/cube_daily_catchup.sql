WITH runs (run_name, since, until, aged_to, clock) AS (
    SELECT 'daily', day::DATE - 1, day::DATE - 1, day, day + INTERVAL 6 HOUR
    FROM generate_series(DATE '2023-06-29', DATE '2023-07-05', INTERVAL 1 DAY) missed (day)
)
SELECT {{digest_columns}}
FROM ({{cube_rows}})
QUALIFY last_refresh_time = max(last_refresh_time) OVER (PARTITION BY sales_item_key)
