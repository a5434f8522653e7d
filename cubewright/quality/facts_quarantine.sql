SELECT sales_item_key,
       item_updated_at_ts,
       concat_ws(
           ',',
           if(
               order_key IS NULL OR product_key IS NULL OR seller_key IS NULL OR sku IS NULL,
               'missing_key', NULL
           ),
           if(item_created_at_dt IS NULL OR item_updated_at_dt IS NULL, 'missing_date', NULL),
           if(item_updated_at_dt < item_created_at_dt, 'updated_before_created', NULL),
           if(price < 0, 'negative_price', NULL),
           if(mobile_order IN (0, 1), NULL, 'bad_mobile_flag'),
           if(status <> '' AND status NOT LIKE ' %' AND status NOT LIKE '% ', NULL, 'bad_status'),
           if({{is_sold}} AND last_del_status_dt IS NULL, 'sold_without_delivery', NULL)
       ) AS reasons
FROM sales_order_item_accum_facts
WHERE reasons <> ''
