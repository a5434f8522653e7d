WITH days AS ({{day_numbers}})
SELECT seller_key,
       CASE arrived.day
           WHEN last_dc_returned_dt THEN 'returned'
           WHEN last_dc_rejected_dt THEN 'rejected'
           ELSE 'canceled'
       END AS return_path,
       count(handed.day) AS handed_back_items,
       count(*) - count(handed.day) AS waiting_items,
       avg(handed.week_no - arrived.week_no) AS mean_days_to_hand_back,
       sum(if(handed.day IS NULL, amount, 0)) AS waiting_value,
       max(as_of.week_no - arrived.week_no) FILTER (handed.day IS NULL) AS oldest_waiting_days
FROM ({{described_items}})
JOIN days arrived
    ON arrived.day = greatest(last_dc_returned_dt, last_dc_rejected_dt, last_dc_canceled_dt)
JOIN days as_of ON as_of.day = DATE '2023-07-05'
LEFT JOIN days handed ON handed.day = last_dc_returned_to_seller_dt
GROUP BY ALL
