-- The sorted values whose quantiles approx_delivery_quantiles estimates.
SELECT if(grouping(seller_key) = 1, 'all', 'seller') AS scope_name,
       seller_key,
       list_sort(list((epoch_us(first_del_status_time) - epoch_us(item_created_at_ts)) / 3.6e9))
           AS hours
FROM ({{latest_items}})
WHERE first_del_status_time >= item_created_at_ts
GROUP BY ROLLUP (seller_key)
HAVING count(*) > 0
