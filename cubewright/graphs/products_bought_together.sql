WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS product_orders
    FROM (SELECT DISTINCT order_key, product_key FROM ({{latest_items}}))
    WHERE order_key IS NOT NULL AND product_key IS NOT NULL
)
SELECT a.product_key AS product_a,
       b.product_key AS product_b,
       count(*) AS pair_orders,
       a.product_orders AS orders_a,
       b.product_orders AS orders_b,
       pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT order_key) FROM baskets) / (orders_a * orders_b) AS lift
FROM baskets a
JOIN baskets b ON a.order_key = b.order_key AND a.product_key < b.product_key
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
