WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_key, unnest([product_b, product_a]) AS partner
    FROM ({{products_bought_together}})
    WHERE 20 * pair_orders >= orders_a + orders_b - pair_orders
),
reachable AS (
    SELECT product_key, product_key AS reached FROM links
    UNION
    SELECT reachable.product_key, partner FROM reachable JOIN links ON links.product_key = reached
)
SELECT product_key,
       min(reached) AS group_key,
       count(*) AS group_size,
       (SELECT count(*) FROM links WHERE product_key = reachable.product_key) AS link_count
FROM reachable
GROUP BY product_key
