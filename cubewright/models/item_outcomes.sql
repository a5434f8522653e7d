-- What the two prediction models learn and are judged on.
WITH days AS ({{day_numbers}})
SELECT sales_item_key,
       if(delivered.day >= created.day, delivered.work_no - created.work_no, NULL) AS actual_days,
       if(delivered.day IS NOT NULL, 0, if(last_rej_status_dt IS NOT NULL, 1, NULL)) AS rejected,
       created.day >= DATE '2023-04-01' AS ordered_later,
       delivered.day < DATE '2023-04-01' AS delivered_earlier
FROM ({{latest_items}})
LEFT JOIN days created ON created.day = item_created_at_dt
LEFT JOIN days delivered ON delivered.day = first_del_status_dt
