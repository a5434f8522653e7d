WITH chosen AS (
    SELECT run_id,
           started_at::DATE AS today,
           workflow_name IS NOT NULL AND workflow_run_id IS NOT NULL AS by_workflow,
           if(by_workflow, workflow_from, coalesce(running_from, '01012023')) AS from_text,
           if(by_workflow, workflow_to, coalesce(running_to, '01062023')) AS to_text,
           (from_text = 'current_date-1') IS TRUE AS daily
    FROM run_requests
),
dated AS (
    SELECT *,
           [
               CASE
                   WHEN daily AND text = 'current_date' THEN today
                   WHEN daily AND regexp_full_match(text, 'current_date-[0-9]{1,4}')
                       THEN today - try_cast(split_part(text, '-', 2) AS INTEGER)
                   WHEN NOT daily AND regexp_full_match(text, '[0-9]{8}') AND text[5:] >= '1900'
                       THEN try_cast(concat_ws('-', text[5:], text[3:4], text[:2]) AS DATE)
               END
               FOR text IN [from_text, to_text]
           ] AS dates,
           list_count(dates) = 2 AS accepted
    FROM chosen
)
SELECT run_id,
       if(by_workflow, 'workflow', 'direct') AS entry_point,
       if(accepted, if(daily, 'daily', 'explicit'), 'rejected') AS run_mode,
       if(accepted, dates[1], NULL) AS since_dt,
       if(accepted, dates[2], NULL) AS as_of_dt,
       if(accepted, count(item_updated_at_dt), NULL) AS fact_rows,
       if(accepted, count(*) FILTER (item_updated_at_dt > dates[2]), NULL) AS rows_after_as_of
FROM dated
LEFT JOIN sales_order_item_accum_facts ON item_updated_at_dt >= dates[1]
GROUP BY run_id, by_workflow, daily, accepted, dates
