WITH runs (run_name, since, until, aged_to, clock) AS (
    VALUES ('history', '-infinity', '2022-12-31', '2023-01-01', '2023-01-01 06:00:00'),
           {{backfill_run}}
)
SELECT {{digest_columns}}
FROM ({{cube_rows}})
QUALIFY last_refresh_time = max(last_refresh_time) OVER (PARTITION BY sales_item_key)
