SELECT grouping(creation_month, platform, shipping_by_module, region_name)::INTEGER AS omitted_mask,
       creation_month,
       platform,
       shipping_by_module,
       region_name,
       count(*) AS item_count,
       count(DISTINCT order_key) AS order_count,
       count(*) FILTER (sold) AS sold_items,
       sum(amount) AS gross_sales,
       sum(if(sold, amount, 0)) AS net_sales
FROM (
    SELECT *, date_trunc('month', item_created_at_dt)::DATE AS creation_month
    FROM ({{described_items}})
)
GROUP BY CUBE (creation_month, platform, shipping_by_module, region_name)
HAVING count(*) > 0
