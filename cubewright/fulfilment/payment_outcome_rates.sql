SELECT payment_method,
       if(amount >= 5000, 'high', if(amount >= 500, 'mid', 'low')) AS price_band,
       (deposit > 0) IS TRUE AS has_deposit,
       count(*) FILTER (outcome = 'kept') AS kept_items,
       count(*) FILTER (outcome = 'returned') AS returned_items,
       count(*) FILTER (outcome = 'rejected') AS rejected_items,
       count(*) FILTER (outcome = 'canceled') AS canceled_items,
       count(*) FILTER (outcome IS NULL) AS open_items,
       avg((outcome <> 'kept')::INTEGER) AS loss_rate,
       sum(if(outcome <> 'kept', amount, 0)) AS lost_value
FROM (
    SELECT *,
           CASE
               WHEN last_return_status_dt IS NOT NULL THEN 'returned'
               WHEN first_del_status_dt IS NOT NULL THEN 'kept'
               WHEN last_rej_status_dt IS NOT NULL THEN 'rejected'
               WHEN last_can_status_dt IS NOT NULL THEN 'canceled'
           END AS outcome
    FROM ({{described_items}})
)
GROUP BY ALL
