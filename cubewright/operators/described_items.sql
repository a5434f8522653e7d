-- Every item's latest state, with the attributes that most reports group or filter by.
SELECT item.*,
       {{is_sold}} AS sold,
       {{platform_label}} AS platform,
       {{module_code}} AS shipping_by_module,
       coalesce(price, 0) AS amount,
       (SELECT min(commercial_cat) FROM product WHERE product_key = item.product_key)
           AS commercial_cat
FROM ({{latest_items}}) item
