-- The exact counts that approx_active_orders estimates.
SELECT day.region_name,
       activity_dt,
       count(*) AS row_count,
       count(DISTINCT order_key) AS order_count,
       count(DISTINCT sku) AS sku_count
FROM (
    SELECT DISTINCT region_name, item_updated_at_dt AS activity_dt FROM sales_order_item_accum_facts
) day
JOIN sales_order_item_accum_facts fact
    ON fact.region_name IS NOT DISTINCT FROM day.region_name
    AND item_updated_at_dt BETWEEN activity_dt - 27 AND activity_dt
GROUP BY ALL
