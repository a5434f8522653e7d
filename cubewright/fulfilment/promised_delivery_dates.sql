WITH days AS ({{day_numbers}}),
working AS (FROM days WHERE is_working)
SELECT sales_item_key,
       customer.day AS customer_due_dt,
       if(sla_max_days > 3, seller.day, created.day) AS seller_due_dt,
       last_del_status_dt > customer_due_dt AS customer_missed,
       last_ready_to_ship_dt > seller_due_dt AS seller_missed
FROM ({{latest_items}})
LEFT JOIN days created ON created.day = if(sla_max_days BETWEEN 1 AND 365, item_created_at_dt, NULL)
LEFT JOIN working customer ON customer.work_no = created.work_no + sla_max_days
LEFT JOIN working seller ON seller.work_no = created.work_no + sla_max_days - 3
