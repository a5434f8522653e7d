as_of.work_no - confirmed.work_no AS confirmation_to_date,
as_of.work_no - in_progress.work_no AS inprogress_to_date,
as_of.work_no - ready.work_no AS rts_to_date,
as_of.work_no - at_dc.work_no AS first_at_dc_to_date,
as_of.work_no - last_at_dc.work_no AS last_at_dc_to_date,
as_of.work_no - created.work_no AS creation_to_date,
as_of.week_no - at_dc.week_no AS atdc_to_today_wk,
as_of.week_no - confirmed.week_no AS confirmed_to_today_wk,
as_of.week_no - created.week_no AS creation_to_today_wk,
(as_of.week_no - ready.week_no)::DOUBLE AS rts_to_today_wk
