-- Every fact row, once for each combination of its matches in the six lookups.
SELECT fact.*, product.* EXCLUDE (product_key), store_name, in_store
FROM sales_order_item_accum_facts fact
LEFT JOIN ({{store_paths}}) ON item_key = sales_item_key
LEFT JOIN product ON product.product_key = fact.product_key
LEFT JOIN comm_sub_old ON id = sales_item_key
LEFT JOIN comm_sub terms
    ON terms.sku = fact.sku AND item_created_at_dt BETWEEN sub_start_date AND sub_end_date
