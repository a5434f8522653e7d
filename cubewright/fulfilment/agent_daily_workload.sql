WITH actions AS (
    SELECT sales_item_key,
           unnest([
               last_confirm_status_agent, last_inprogress_agent, last_ready_to_ship_agent,
               first_at_dc_agent, last_shipped_agent, last_del_status_agent, last_rej_status_agent,
               last_can_status_agent, last_being_returned_agent, last_return_status_agent
           ]) AS agent,
           unnest([
               last_confirm_status_time, last_inprogress_time, last_ready_to_ship_time,
               first_at_dc_time, last_shipped_time, last_del_status_time, last_rej_status_time,
               last_can_status_time, last_being_returned_time, last_return_status_time
           ]) AS moment
    FROM ({{latest_items}})
)
SELECT agent,
       moment::DATE AS work_dt,
       count(*) AS action_count,
       count(DISTINCT sales_item_key) AS item_count,
       min(moment) AS first_action_ts,
       max(moment) AS last_action_ts,
       max(epoch_us(moment) - epoch_us(previous)) // 1000000 AS longest_pause_seconds
FROM (
    SELECT *, lag(moment) OVER (PARTITION BY agent, moment::DATE ORDER BY moment) AS previous
    FROM actions
    WHERE moment IS NOT NULL AND agent <> ''
)
GROUP BY ALL
