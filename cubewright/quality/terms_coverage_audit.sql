WITH ranges AS (SELECT * FROM comm_sub WHERE sku IS NOT NULL AND sub_start_date <= sub_end_date),
depths AS (
    SELECT *,
           (
               SELECT count(*) FROM ranges
               WHERE sku = piece.sku AND first_day BETWEEN sub_start_date AND sub_end_date
           ) AS depth
    FROM ({{terms_pieces}}) piece
),
runs AS (
    SELECT sku, min(first_day) AS from_dt, max(last_day) AS to_dt, depth
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY sku ORDER BY first_day)
                   - row_number() OVER (PARTITION BY sku, depth ORDER BY first_day) AS island
        FROM depths
    )
    WHERE depth <> 1
    GROUP BY sku, depth, island
)
SELECT *,
       if(depth = 0, 'gap', 'overlap') AS problem,
       (
           SELECT count(*) FROM sales_order_item_accum_facts
           WHERE sku = runs.sku AND item_created_at_dt BETWEEN from_dt AND to_dt
       ) AS fact_rows
FROM runs
