SELECT sales_month,
       commercial_cat,
       (row_number() OVER (
           PARTITION BY sales_month, commercial_cat ORDER BY sum(amount) DESC, sku
       ))::INTEGER AS sales_rank,
       sku,
       count(*) AS sold_items,
       sum(amount) AS net_sales
FROM ({{dated_sales}})
WHERE sku IS NOT NULL
GROUP BY sales_month, commercial_cat, sku
QUALIFY sales_rank <= 10
