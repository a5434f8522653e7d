WITH lives AS (
    SELECT region_name,
           amount,
           item_created_at_dt AS opens,
           least(first_del_status_dt, last_rej_status_dt, last_can_status_dt, 'infinity') AS ends,
           greatest(opens, ends) AS closes
    FROM ({{described_items}})
    WHERE item_created_at_dt IS NOT NULL
)
SELECT region_name,
       day::DATE AS backlog_dt,
       count(*) FILTER (opens = day) AS opened_items,
       count(*) FILTER (closes = day) AS closed_items,
       count(*) FILTER (opens <= day AND closes > day) AS open_items,
       sum(if(opens <= day AND closes > day, amount, 0)) AS open_value
FROM lives, generate_series(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY) period (day)
GROUP BY ALL
