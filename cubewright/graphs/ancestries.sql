-- Every item with each item that its walk visits, itself included, one link at a time.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT sales_item_key, parent_item_key FROM ({{latest_items}})
),
walks AS (
    SELECT sales_item_key AS item, sales_item_key AS visited, parent_item_key AS next_up,
           [sales_item_key] AS path
    FROM links
    UNION ALL
    SELECT item, sales_item_key, parent_item_key, list_append(path, sales_item_key)
    FROM walks JOIN links ON sales_item_key = next_up
    WHERE NOT list_contains(path, next_up)
)
SELECT item, visited, next_up, (len(path) - 1)::INTEGER AS distance,
       list_contains(path, next_up) AS loops
FROM walks
