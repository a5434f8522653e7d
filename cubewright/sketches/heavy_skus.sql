-- The SKUs that approx_heavy_skus finds, by counting every SKU.
SELECT sku, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM sales_order_item_accum_facts
WHERE sku IS NOT NULL
GROUP BY sku
QUALIFY row_count * 500 >= total_rows
