WITH milestones AS (
    SELECT sales_item_key,
           unnest(range(11)) AS place,
           unnest([
               'created', 'confirmed', 'in_progress', 'ready_to_ship', 'at_dc', 'shipped',
               'delivered', 'rejected', 'canceled', 'being_returned', 'returned'
           ]) AS name,
           unnest([
               item_created_at_ts, last_confirm_status_time, last_inprogress_time,
               last_ready_to_ship_time, first_at_dc_time, last_shipped_time, first_del_status_time,
               last_rej_status_time, last_can_status_time, last_being_returned_time,
               last_return_status_time
           ]) AS moment
    FROM ({{latest_items}})
),
paths AS (
    SELECT string_agg(name, '>' ORDER BY moment, place) AS variant,
           (epoch_us(max(moment)) - epoch_us(min(moment))) / 3.6e9 AS hours
    FROM milestones
    WHERE moment IS NOT NULL
    GROUP BY sales_item_key
)
SELECT variant,
       count(*) AS item_count,
       count(*) / (SELECT count(*) FROM paths) AS item_share,
       avg(hours) AS mean_hours
FROM paths
GROUP BY variant
