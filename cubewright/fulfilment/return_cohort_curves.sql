SELECT date_trunc('month', first_del_status_dt)::DATE AS delivery_month,
       commercial_cat,
       horizon_days,
       count(*) AS eligible_items,
       count(*) FILTER (
           last_being_returned_dt BETWEEN first_del_status_dt AND first_del_status_dt + horizon_days
       ) AS returned_items,
       returned_items / eligible_items AS return_rate
FROM (SELECT *, unnest([3, 7, 14, 30, 60]) AS horizon_days FROM ({{described_items}}))
WHERE first_del_status_dt + horizon_days <= DATE '2023-07-05'
GROUP BY 1, 2, 3
