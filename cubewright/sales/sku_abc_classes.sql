WITH ranked AS (
    SELECT *,
           row_number() OVER best_first AS sales_rank,
           sum(net_sales) OVER best_first AS so_far,
           sum(net_sales) OVER () AS total
    FROM (SELECT sku, sum(amount) AS net_sales FROM ({{described_items}}) WHERE sold GROUP BY ALL)
    WHERE sku IS NOT NULL AND net_sales > 0
    WINDOW best_first AS (ORDER BY net_sales DESC, sku)
)
SELECT sku,
       net_sales,
       sales_rank,
       so_far / total AS cumulative_share,
       CASE
           WHEN so_far - net_sales < 0.80 * total THEN 'A'
           WHEN so_far - net_sales < 0.95 * total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
