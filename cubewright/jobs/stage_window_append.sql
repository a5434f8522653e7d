WITH stage AS (SELECT {{digest_columns}} FROM ({{sales_cube}}))
SELECT * FROM stage WHERE item_updated_at_dt BETWEEN DATE '2023-01-01' AND DATE '2023-06-01'
UNION ALL
SELECT * FROM stage WHERE item_updated_at_dt BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
