SELECT {{digest_columns}} FROM ({{sales_cube}})
WHERE item_updated_at_dt BETWEEN DATE '2023-01-01' AND DATE '2023-06-01'
