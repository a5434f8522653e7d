SELECT *, date_trunc('month', last_del_status_dt)::DATE AS sales_month
FROM ({{described_items}})
WHERE sold AND last_del_status_dt IS NOT NULL
