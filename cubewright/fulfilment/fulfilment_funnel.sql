WITH progress AS (
    SELECT item_created_at_dt - dayofweek(item_created_at_dt)::INTEGER AS creation_week,
           platform,
           CASE
               WHEN first_del_status_dt IS NOT NULL THEN 6
               WHEN last_shipped_dt IS NOT NULL THEN 5
               WHEN last_ready_to_ship_dt IS NOT NULL THEN 4
               WHEN last_inprogress_dt IS NOT NULL THEN 3
               WHEN last_confirm_status_dt IS NOT NULL THEN 2
               ELSE 1
           END AS furthest,
           unnest([1, 2, 3, 4, 5, 6]) AS step_no,
           unnest(['created', 'confirmed', 'in_progress', 'ready_to_ship', 'shipped', 'delivered'])
               AS step_name
    FROM ({{described_items}})
    WHERE item_created_at_dt IS NOT NULL
)
SELECT *,
       reached_items / nullif(
           lag(reached_items) OVER (PARTITION BY creation_week, platform ORDER BY step_no), 0
       ) AS conversion
FROM (
    SELECT * EXCLUDE (furthest), count(*) FILTER (furthest >= step_no) AS reached_items
    FROM progress
    GROUP BY ALL
)
