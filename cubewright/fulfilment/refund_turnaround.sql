WITH days AS ({{day_numbers}})
SELECT date_trunc('month', returned.day)::DATE AS return_month,
       payment_method,
       count(refunded.day) AS refunded_items,
       count(*) - count(refunded.day) AS pending_items,
       avg(refunded.work_no - returned.work_no) AS mean_refund_days,
       max(refunded.work_no - returned.work_no) AS max_refund_days,
       sum(if(refunded.day IS NULL, amount - coalesce(discount_amount, 0), 0)) AS pending_value
FROM ({{described_items}})
JOIN days returned ON returned.day = last_return_status_dt
LEFT JOIN days refunded ON refunded.day = last_refunded_dt
GROUP BY ALL
