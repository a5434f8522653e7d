SELECT * FROM sales_order_item_accum_facts WHERE item_updated_at_dt >= DATE '2023-07-05' - 1
