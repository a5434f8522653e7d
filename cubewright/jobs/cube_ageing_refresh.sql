WITH runs (run_name, since, until, aged_to, clock) AS (
    VALUES {{backfill_run}},
           ('refresh', '2023-01-01', 'infinity', '2023-07-06', '2023-07-06 06:00:00')
)
SELECT sales_item_key, item_updated_at_ts, confirmation_to_date, inprogress_to_date, rts_to_date,
       first_at_dc_to_date, last_at_dc_to_date, creation_to_date, atdc_to_today_wk,
       confirmed_to_today_wk, creation_to_today_wk, last_refresh_time, rts_to_today_wk
FROM ({{cube_rows}})
WHERE (run_name = 'refresh')
    = (last_deliver_date IS NULL AND last_reject_date IS NULL AND last_cancel_date IS NULL)
