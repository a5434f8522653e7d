WITH monthly AS (
    SELECT sales_month, order_channel, count(*) AS sold_items, sum(amount) AS net_sales
    FROM (
        SELECT DISTINCT sales_item_key, sales_month, amount, {{channel_label}} AS order_channel
        FROM ({{dated_sales}})
        LEFT JOIN ({{store_paths}}) ON item_key = sales_item_key
    )
    GROUP BY ALL
)
SELECT monthly.*, monthly.net_sales / earlier.net_sales - 1 AS growth
FROM monthly
LEFT JOIN monthly earlier
    ON earlier.order_channel IS NOT DISTINCT FROM monthly.order_channel
    AND earlier.sales_month + INTERVAL 1 MONTH = monthly.sales_month
    AND earlier.net_sales > 0
