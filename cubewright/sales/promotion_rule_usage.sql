WITH applied AS (
    SELECT *, count(*) OVER (PARTITION BY sales_item_key) AS rule_count
    FROM (
        SELECT DISTINCT sales_item_key, amount, discount_amount,
               trim(unnest(string_split(sales_item_rules_applied, ',')), ' ') AS rule_id
        FROM ({{described_items}})
    )
    WHERE rule_id <> ''
)
SELECT rule_id,
       count(*) AS item_count,
       count(*) FILTER (rule_count > 1) AS stacked_items,
       sum(amount) AS gross_sales,
       sum(coalesce(discount_amount, 0) / rule_count) AS attributed_discount
FROM applied
GROUP BY ALL
