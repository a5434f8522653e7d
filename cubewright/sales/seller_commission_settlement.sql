WITH sales AS ({{dated_sales}}),
offers AS (
    SELECT id AS sales_item_key, DATE 'infinity' AS agreed_on, commission_rate, subsidy_amount
    FROM comm_sub_old
    UNION ALL
    SELECT sales_item_key, sub_start_date, commission_rate, subsidy_amount
    FROM sales JOIN comm_sub USING (sku)
    WHERE item_created_at_dt BETWEEN sub_start_date AND sub_end_date
),
chosen AS (
    FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY sales_item_key
        ORDER BY agreed_on DESC, commission_rate DESC NULLS LAST, subsidy_amount DESC NULLS LAST
    ) = 1
)
SELECT seller_key,
       sales_month,
       count(*) AS sold_items,
       count(*) FILTER (agreed_on IS NULL) AS items_without_terms,
       sum(amount) AS net_sales,
       sum(round(amount * coalesce(commission_rate, 0), 2)) AS commission_due,
       sum(coalesce(subsidy_amount, 0)) AS subsidy_due,
       sum(coalesce(seller_commission, 0)) AS commission_booked
FROM sales LEFT JOIN chosen USING (sales_item_key)
GROUP BY ALL
