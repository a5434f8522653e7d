WITH observed AS (
    SELECT shipping_by_module,
           least(first_del_status_dt, last_rej_status_dt, last_can_status_dt, '2023-06-01') AS ends,
           (ends = first_del_status_dt) IS TRUE AS delivered,
           (ends - item_created_at_dt)::INTEGER AS elapsed_days
    FROM ({{described_items}})
    WHERE item_created_at_dt <= DATE '2023-06-01'
),
steps AS (
    SELECT shipping_by_module,
           elapsed_days,
           (sum(count(*)) OVER (PARTITION BY shipping_by_module ORDER BY elapsed_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (delivered) AS delivered_items,
           count(*) FILTER (NOT delivered) AS censored_items
    FROM observed
    WHERE elapsed_days >= 0
    GROUP BY shipping_by_module, elapsed_days
)
SELECT *,
       product(1 - delivered_items / at_risk)
           OVER (PARTITION BY shipping_by_module ORDER BY elapsed_days) AS undelivered_share
FROM steps
