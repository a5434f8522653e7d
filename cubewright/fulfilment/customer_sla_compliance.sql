WITH days AS ({{day_numbers}})
SELECT date_trunc('month', last_del_status_dt)::DATE AS delivery_month,
       region_name,
       shipping_by_module,
       count(*) AS delivered_items,
       count(*) FILTER (lead_days <= sla_max_days) AS on_time_items,
       avg((lead_days <= sla_max_days)::INTEGER) AS on_time_rate,
       avg(lead_days) AS mean_lead_days,
       avg(lead_days - sla_max_days) FILTER (lead_days > sla_max_days) AS mean_days_late
FROM (
    SELECT item.*, delivered.work_no - created.work_no AS lead_days
    FROM ({{described_items}}) item
    JOIN days created ON created.day = item_created_at_dt
    JOIN days delivered ON delivered.day = last_del_status_dt
    WHERE sla_max_days > 0
)
GROUP BY ALL
