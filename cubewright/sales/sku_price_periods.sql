WITH placed AS (
    SELECT sku,
           price,
           item_created_at_ts,
           row_number() OVER (PARTITION BY sku ORDER BY item_created_at_ts, sales_item_key)
               AS place,
           row_number() OVER (PARTITION BY sku, price ORDER BY item_created_at_ts, sales_item_key)
               AS place_at_price
    FROM ({{latest_items}})
    WHERE sku IS NOT NULL AND item_created_at_ts IS NOT NULL AND price > 0
)
SELECT sku,
       row_number() OVER history AS period_no,
       price,
       min(item_created_at_ts) AS first_ordered_ts,
       max(item_created_at_ts) AS last_ordered_ts,
       count(*) AS item_count,
       price - lag(price) OVER history AS price_change
FROM placed
GROUP BY sku, price, place - place_at_price
WINDOW history AS (PARTITION BY sku ORDER BY min(place))
