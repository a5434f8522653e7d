SELECT operating_dt,
       shipping_by_module,
       count(*) FILTER (sold) AS sold_items,
       count(*) FILTER (NOT sold AND NOT rejected) AS returned_items,
       count(*) FILTER (rejected) AS rejected_items,
       sum(if(sold, amount, 0)) AS net_sales,
       sum(if(sold OR rejected, 0, amount)) AS returned_value,
       sum(if(rejected, amount, 0)) AS rejected_value
FROM (
    SELECT *, upper(status) = 'REJECTED' AS rejected, {{booking_day}} AS operating_dt
    FROM ({{described_items}})
)
WHERE operating_dt IS NOT NULL
GROUP BY ALL
