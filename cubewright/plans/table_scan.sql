SELECT 'sales_order_item_accum_facts' AS table_name, 101 AS column_count, count(*) AS row_count
FROM sales_order_item_accum_facts
UNION ALL
SELECT 'retail_app_order_items', 2, count(*) FROM retail_app_order_items
UNION ALL
SELECT 'retail_app_employees', 2, count(*) FROM retail_app_employees
UNION ALL
SELECT 'retail_app_stores', 2, count(*) FROM retail_app_stores
UNION ALL
SELECT 'product', 5, count(*) FROM product
UNION ALL
SELECT 'comm_sub_old', 3, count(*) FROM comm_sub_old
UNION ALL
SELECT 'comm_sub', 5, count(*) FROM comm_sub
UNION ALL
SELECT 'holidays', 2, count(*) FROM holidays
