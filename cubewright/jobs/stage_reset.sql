SELECT 'loaded' AS moment, 166 AS column_count, count(*) AS row_count FROM ({{sales_cube}})
UNION ALL
SELECT 'reset', 166, 0
