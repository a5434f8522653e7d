-- The stretches of days within which none of the preceding `ranges` of a SKU starts or ends.
SELECT sku, first_day, lead(first_day) OVER (PARTITION BY sku ORDER BY first_day) - 1 AS last_day
FROM (
    SELECT sku, sub_start_date AS first_day FROM ranges
    UNION
    SELECT sku, sub_end_date + 1 FROM ranges
)
QUALIFY last_day IS NOT NULL
