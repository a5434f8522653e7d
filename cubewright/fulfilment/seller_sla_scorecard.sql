WITH days AS ({{day_numbers}})
SELECT seller_key,
       last(seller_name_eg ORDER BY sales_item_key) FILTER (seller_name_eg IS NOT NULL)
           AS seller_name,
       count(*) AS item_count,
       count(last_can_status_dt) AS canceled_items,
       count(last_return_status_dt) AS returned_items,
       count(preparation) AS measured_items,
       count(*) FILTER (preparation > sla_max_days - 3) AS breached_items,
       breached_items / nullif(measured_items, 0) AS breach_rate,
       avg(preparation) AS mean_preparation_days
FROM (
    SELECT item.*, if(sla_max_days > 0, ready.work_no - confirmed.work_no, NULL) AS preparation
    FROM ({{latest_items}}) item
    LEFT JOIN days confirmed ON confirmed.day = last_confirm_status_dt
    LEFT JOIN days ready ON ready.day = last_ready_to_ship_dt
)
WHERE seller_key IS NOT NULL
GROUP BY seller_key
