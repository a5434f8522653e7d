WITH steps AS (
    SELECT unnest(names) AS milestone, generate_subscripts(names, 1) AS step
    FROM (
        SELECT [
            'item_created_at_dt', 'last_placed_dt', 'last_confirm_status_dt', 'last_inprogress_dt',
            'last_ready_to_ship_dt', 'first_at_dc_dt', 'last_at_dc_dt', 'last_shipped_dt',
            'first_del_status_dt', 'last_del_status_dt', 'last_being_returned_dt',
            'last_return_status_dt'
        ] AS names
    )
),
dates AS (
    UNPIVOT (SELECT sales_item_key, COLUMNS('_dt$') FROM ({{latest_items}}))
    ON COLUMNS('_dt$') INTO NAME milestone VALUE milestone_dt
)
SELECT sales_item_key,
       milestone,
       milestone_dt,
       max(milestone_dt) OVER (
           PARTITION BY sales_item_key ORDER BY step
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS expected_from_dt,
       (expected_from_dt - milestone_dt)::INTEGER AS days_early
FROM dates JOIN steps USING (milestone)
QUALIFY days_early > 0
