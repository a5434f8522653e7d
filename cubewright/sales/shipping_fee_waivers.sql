SELECT region_name,
       address_city,
       shipping_by_module,
       count(*) AS sold_items,
       sum(listed) AS listed_fees,
       sum(charged) AS charged_fees,
       sum(waiver) AS waived_fees,
       count(*) FILTER (waiver > 0) AS waived_items
FROM (
    SELECT *,
           coalesce(original_shipping_fees, 0) AS listed,
           coalesce(shipping_fees, 0) AS charged,
           if(is_shipping_inclusive = 1, coalesce(shipping_value, 0), 0) AS included,
           greatest(listed - charged - included, 0) AS waiver
    FROM ({{described_items}})
    WHERE sold
)
GROUP BY ALL
