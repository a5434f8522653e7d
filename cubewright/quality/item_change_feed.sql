WITH states AS (
    SELECT *, item_updated_at_dt >= DATE '2023-01-01' AS is_new
    FROM sales_order_item_accum_facts
    WHERE item_updated_at_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sales_item_key, is_new ORDER BY item_updated_at_ts DESC NULLS LAST
    ) = 1
),
cells AS (
    UNPIVOT (
        SELECT sales_item_key, is_new, item_updated_at_ts,
               [
                   COLUMNS(
                       * EXCLUDE (sales_item_key, is_new, item_updated_at_ts, item_updated_at_dt)
                   )::TEXT
               ] AS '\0'
        FROM states
    )
    ON COLUMNS(* EXCLUDE (sales_item_key, is_new, item_updated_at_ts)) INTO NAME name VALUE cell
),
compared AS (
    SELECT fresh.sales_item_key,
           earlier.item_updated_at_ts AS old_updated_ts,
           fresh.item_updated_at_ts AS new_updated_ts,
           count(earlier.name) > 0 AS known,
           string_agg(fresh.name, ',' ORDER BY fresh.name)
               FILTER (earlier.cell[1] IS DISTINCT FROM fresh.cell[1]) AS changed
    FROM (FROM cells WHERE is_new) fresh
    LEFT JOIN (FROM cells WHERE NOT is_new) earlier
        ON earlier.sales_item_key = fresh.sales_item_key AND earlier.name = fresh.name
    GROUP BY ALL
)
SELECT sales_item_key,
       if(known, if(changed IS NULL, 'unchanged', 'update'), 'insert') AS change_type,
       old_updated_ts,
       new_updated_ts,
       if(known, coalesce(changed, ''), NULL) AS changed_columns
FROM compared
