SELECT sales_item_key, item_updated_at_ts, item_updated_at_dt, status, price, last_dc_status,
       last_del_status_dt, row_count, state_count
FROM ({{latest_items}})
JOIN (
    SELECT sales_item_key,
           count(*) AS row_count,
           count(DISTINCT [item_updated_at_ts]) AS state_count
    FROM sales_order_item_accum_facts
    GROUP BY ALL
) USING (sales_item_key)
