WITH days AS ({{day_numbers}}),
stages AS (
    SELECT *,
           unnest(['shipped', 'at_dc', 'ready_to_ship', 'in_progress', 'confirmed', 'created'])
               AS stage_name,
           unnest([
               last_shipped_dt, first_at_dc_dt, last_ready_to_ship_dt, last_inprogress_dt,
               last_confirm_status_dt, item_created_at_dt
           ]) AS entered_on,
           unnest(range(6)) AS place
    FROM ({{described_items}})
    WHERE item_created_at_dt <= DATE '2023-06-01'
        AND (first_del_status_dt <= DATE '2023-06-01') IS NOT TRUE
        AND (last_rej_status_dt <= DATE '2023-06-01') IS NOT TRUE
        AND (last_can_status_dt <= DATE '2023-06-01') IS NOT TRUE
),
aged AS (
    SELECT stages.*, as_of.work_no - entered.work_no AS age
    FROM stages
    JOIN days as_of ON as_of.day = DATE '2023-06-01'
    JOIN days entered ON entered.day = entered_on AND entered_on <= as_of.day
    QUALIFY place = min(place) OVER (PARTITION BY sales_item_key)
)
SELECT stage_name,
       shipping_by_module,
       CASE
           WHEN age >= 21 THEN '21+'
           WHEN age >= 11 THEN '11-20'
           WHEN age >= 6 THEN '6-10'
           WHEN age >= 3 THEN '3-5'
           ELSE '0-2'
       END AS age_bucket,
       count(*) AS open_items,
       sum(amount) AS open_value,
       max(age) AS max_age
FROM aged
GROUP BY ALL
