SELECT link_name, key_value, count(*) AS source_rows
FROM (
    SELECT 'fact_product' AS link_name, product_key::TEXT AS key_value
    FROM sales_order_item_accum_facts ANTI JOIN product USING (product_key)
    UNION ALL
    SELECT 'retail_fact', item_key::TEXT
    FROM retail_app_order_items ANTI JOIN sales_order_item_accum_facts ON item_key = sales_item_key
    UNION ALL
    SELECT 'retail_employee', client_key::TEXT
    FROM retail_app_order_items ANTI JOIN retail_app_employees USING (client_key)
    UNION ALL
    SELECT 'employee_store', store_key::TEXT
    FROM retail_app_employees ANTI JOIN retail_app_stores USING (store_key)
    UNION ALL
    SELECT 'legacy_fact', id::TEXT
    FROM comm_sub_old ANTI JOIN sales_order_item_accum_facts ON id = sales_item_key
    UNION ALL
    SELECT 'terms_fact', sku
    FROM comm_sub ANTI JOIN sales_order_item_accum_facts USING (sku)
)
GROUP BY ALL
