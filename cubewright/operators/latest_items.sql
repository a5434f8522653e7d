SELECT *
FROM sales_order_item_accum_facts
QUALIFY row_number() OVER (
    PARTITION BY sales_item_key ORDER BY item_updated_at_ts DESC NULLS LAST
) = 1
