SELECT item AS sales_item_key,
       if(loops, NULL, visited) AS root_item_key,
       if(loops, NULL, distance) AS depth,
       if(loops, 'cyclic', if(next_up IS NULL, 'rooted', 'orphaned')) AS resolution
FROM ({{ancestries}})
QUALIFY distance = max(distance) OVER (PARTITION BY item)
