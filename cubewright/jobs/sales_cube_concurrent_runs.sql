WITH runs (run_name, since, until, aged_to, clock) AS (
    VALUES {{backfill_run}}, {{daily_run}}
)
SELECT run_name, {{digest_columns}} FROM ({{cube_rows}})
