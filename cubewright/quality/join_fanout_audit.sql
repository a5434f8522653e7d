WITH counted AS (
    SELECT sales_item_key,
           price,
           greatest(1, (SELECT count(*) FROM ({{store_paths}}) WHERE item_key = sales_item_key))
               AS store_paths,
           greatest(1, (SELECT count(*) FROM product WHERE product_key = item.product_key))
               AS product_rows,
           greatest(1, (SELECT count(*) FROM comm_sub_old WHERE id = sales_item_key))
               AS legacy_rows,
           greatest(1, (
               SELECT count(*) FROM comm_sub
               WHERE sku = item.sku AND item_created_at_dt BETWEEN sub_start_date AND sub_end_date
           )) AS terms_rows
    FROM ({{latest_items}}) item
)
SELECT * EXCLUDE (price),
       store_paths * product_rows * legacy_rows * terms_rows AS cube_rows,
       (coalesce(price, 0) * (cube_rows - 1))::DECIMAL(22, 2) AS excess_price
FROM counted
WHERE cube_rows > 1
