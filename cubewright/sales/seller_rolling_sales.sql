WITH daily AS (
    SELECT seller_key, last_del_status_dt AS operating_dt, sum(amount) AS net_sales
    FROM ({{dated_sales}})
    GROUP BY ALL
)
SELECT daily.seller_key,
       daily.operating_dt,
       daily.net_sales,
       sum(past.net_sales) FILTER (daily.operating_dt - past.operating_dt < 7) AS sales_7d,
       sum(past.net_sales) FILTER (daily.operating_dt - past.operating_dt < 28) AS sales_28d,
       sum(past.net_sales) AS sales_to_date
FROM daily
JOIN daily past ON past.seller_key = daily.seller_key AND past.operating_dt <= daily.operating_dt
GROUP BY ALL
