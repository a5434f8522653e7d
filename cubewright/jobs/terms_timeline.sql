-- A winner can only change on a day on which a range starts, or on the day after one ends.
WITH ranges AS (SELECT * FROM comm_sub WHERE sku IS NOT NULL AND sub_start_date <= sub_end_date),
pieces AS ({{terms_pieces}}),
winners AS (
    SELECT pieces.*, commission_rate, subsidy_amount
    FROM pieces
    JOIN ranges ON ranges.sku = pieces.sku AND first_day BETWEEN sub_start_date AND sub_end_date
    QUALIFY row_number() OVER (
        PARTITION BY pieces.sku, first_day
        ORDER BY sub_start_date DESC, sub_end_date DESC,
                 commission_rate DESC NULLS LAST, subsidy_amount DESC NULLS LAST
    ) = 1
),
islands AS (
    SELECT *,
           last_day - sum(last_day - first_day + 1) OVER (
               PARTITION BY sku, commission_rate, subsidy_amount ORDER BY first_day
           )::INTEGER AS island
    FROM winners
)
SELECT sku, min(first_day) AS valid_from, max(last_day) AS valid_to, commission_rate, subsidy_amount
FROM islands
GROUP BY sku, commission_rate, subsidy_amount, island
