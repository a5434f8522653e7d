WITH days AS ({{day_numbers}}),
rolled_up AS (
    SELECT order_key,
           count(*) AS item_count,
           count(*) FILTER (sold) AS sold_items,
           count(DISTINCT seller_key) AS seller_count,
           count(DISTINCT last_del_status_dt) AS delivery_dates,
           sum(list_sum([amount, shipping_fees, cod_fees, -discount_amount])) AS order_value,
           if(bool_and(sold), 'full', if(bool_or(sold), 'partial', 'none')) AS outcome,
           min(item_created_at_dt) AS creation_date,
           first(last_del_status_dt ORDER BY last_del_status_dt DESC NULLS FIRST) AS completed_on
    FROM ({{described_items}})
    WHERE order_key IS NOT NULL
    GROUP BY ALL
)
SELECT rolled_up.* EXCLUDE (completed_on), completed.work_no - created.work_no AS days_to_complete
FROM rolled_up
LEFT JOIN days created ON created.day = creation_date
LEFT JOIN days completed ON completed.day = completed_on
