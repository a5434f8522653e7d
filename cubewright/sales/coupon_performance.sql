SELECT coupon_rule_key,
       code AS coupon_code,
       count(*) AS item_count,
       count(DISTINCT order_key) AS order_count,
       count(*) FILTER (sold) AS sold_items,
       sum(if(sold, amount, 0)) AS net_sales,
       coalesce(sum(discount_amount) FILTER (sold), 0) AS discount_cost,
       if(discount_cost > 0, net_sales / discount_cost, NULL) AS sales_per_discount,
       min(item_created_at_dt) AS first_used_dt,
       max(item_created_at_dt) AS last_used_dt
FROM (SELECT *, nullif(trim(upper(coupon_code), ' '), '') AS code FROM ({{described_items}}))
WHERE coupon_rule_key IS NOT NULL
GROUP BY coupon_rule_key, code
