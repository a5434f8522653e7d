SELECT visited AS sales_item_key,
       count(*) FILTER (distance > 0) AS descendant_count,
       count(*) FILTER (distance > 0 AND sold) AS sold_descendants,
       max(distance) AS levels_below,
       sum(amount) AS bundle_value,
       first(last_del_status_dt ORDER BY last_del_status_dt DESC NULLS FIRST) AS all_delivered_dt
FROM ({{ancestries}})
JOIN ({{described_items}}) part ON part.sales_item_key = item
GROUP BY visited
HAVING count(*) > 1
