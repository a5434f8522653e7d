WITH runs (run_name, since, until, aged_to, clock) AS (
    VALUES {{backfill_run}}
)
SELECT * EXCLUDE (run_name) FROM ({{cube_rows}})
