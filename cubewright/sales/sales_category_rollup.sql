WITH listings AS (
    SELECT product_key, [commercial_cat, commercial_sub_cat, commercial_sub_sub_cat] AS levels
    FROM product
    QUALIFY row_number() OVER (
        PARTITION BY product_key
        ORDER BY commercial_cat NULLS LAST, commercial_sub_cat NULLS LAST,
                 commercial_sub_sub_cat NULLS LAST
    ) = 1
),
nodes AS (
    SELECT depth,
           coalesce(levels, [NULL, NULL, NULL])[1:depth] AS path,
           count(*) AS sold_items,
           count(DISTINCT order_key) AS order_count,
           sum(amount) AS net_sales
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM ({{described_items}}) WHERE sold)
    LEFT JOIN listings USING (product_key)
    GROUP BY ALL
)
SELECT node.depth,
       node.path[1] AS commercial_cat,
       node.path[2] AS commercial_sub_cat,
       node.path[3] AS commercial_sub_sub_cat,
       node.sold_items,
       node.order_count,
       node.net_sales,
       node.net_sales / nullif(parent.net_sales, 0) AS share_of_parent
FROM nodes node
LEFT JOIN nodes parent
    ON parent.depth = node.depth - 1 AND parent.path IS NOT DISTINCT FROM node.path[1:parent.depth]
