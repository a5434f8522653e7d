WITH days AS ({{day_numbers}})
SELECT commercial_cat,
       count(*) AS row_count,
       count(delivered.day - created.day) AS measured_rows,
       sum(delivered.week_no - created.week_no)::BIGINT AS days_exc_weekend,
       sum(delivered.work_no - created.work_no)::BIGINT AS days_exc_holiday
FROM sales_order_item_accum_facts
LEFT JOIN product USING (product_key)
LEFT JOIN days created ON created.day = item_created_at_dt
LEFT JOIN days delivered ON delivered.day = last_del_status_dt
WHERE item_updated_at_dt >= DATE '2023-01-01'
GROUP BY ALL
