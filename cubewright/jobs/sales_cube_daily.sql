WITH runs (run_name, since, until, aged_to, clock) AS (
    VALUES {{daily_run}}
)
SELECT * EXCLUDE (run_name) FROM ({{cube_rows}})
