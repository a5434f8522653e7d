SELECT sales_month,
       store_key,
       client_key,
       count(*) AS sold_items,
       sum(amount) AS net_sales,
       (rank() OVER (PARTITION BY sales_month, store_key ORDER BY sum(amount) DESC))::INTEGER
           AS store_rank
FROM (
    SELECT DISTINCT sales_item_key, sales_month, amount, store_key, client_key
    FROM ({{dated_sales}})
    JOIN ({{store_paths}}) ON item_key = sales_item_key AND in_store
)
GROUP BY sales_month, store_key, client_key
