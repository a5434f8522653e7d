WITH days AS ({{day_numbers}}),
stages AS (
    SELECT commercial_cat,
           unnest([
               'creation_to_confirmed', 'inprogress_to_rts', 'rts_to_shipped', 'shipped_to_deliver'
           ]) AS measure_name,
           unnest([item_created_at_dt, last_inprogress_dt, last_ready_to_ship_dt, last_shipped_dt])
               AS began_on,
           unnest([
               last_confirm_status_dt, last_ready_to_ship_dt, last_shipped_dt, last_del_status_dt
           ]) AS ended_on
    FROM ({{described_items}})
),
sorted AS (
    SELECT commercial_cat, measure_name, count(*) AS n,
           list_sort(list(ended.work_no - began.work_no)) AS lengths
    FROM stages
    JOIN days began ON began.day = began_on
    JOIN days ended ON ended.day = ended_on
    GROUP BY ALL
)
SELECT commercial_cat,
       measure_name,
       n AS item_count,
       lengths[ceil(0.5 * n)::BIGINT] AS p50_days,
       lengths[ceil(0.9 * n)::BIGINT] AS p90_days,
       lengths[ceil(0.99 * n)::BIGINT] AS p99_days,
       lengths[n] AS max_days
FROM sorted
