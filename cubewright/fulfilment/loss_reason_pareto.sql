WITH losses AS (
    SELECT commercial_cat,
           amount,
           unnest(['canceled', 'rejected', 'returned']) AS loss_type,
           unnest([last_can_status_dt, last_rej_status_dt, last_return_status_dt]) AS lost_on,
           unnest([last_can_status_reason, last_rej_status_reason, last_return_status_reason])
               AS typed_reason,
           unnest([
               last_can_status_sub_reason, last_rej_status_sub_reason, last_return_status_sub_reason
           ]) AS typed_sub_reason
    FROM ({{described_items}})
),
details AS (
    SELECT commercial_cat,
           loss_type,
           coalesce(nullif(trim(lower(typed_reason), ' '), ''), 'unknown') AS reason,
           coalesce(nullif(trim(lower(typed_sub_reason), ' '), ''), 'unknown') AS sub_reason,
           count(*) AS n,
           sum(amount) AS amount
    FROM losses
    WHERE lost_on IS NOT NULL
    GROUP BY ALL
)
SELECT commercial_cat,
       loss_type,
       reason,
       sum(n)::BIGINT AS item_count,
       sum(amount) AS lost_value,
       first(sub_reason ORDER BY n DESC, sub_reason) AS top_sub_reason,
       (row_number() OVER ranking)::INTEGER AS reason_rank,
       sum(sum(n)) OVER ranking / sum(sum(n)) OVER (PARTITION BY commercial_cat, loss_type)
           AS cumulative_share
FROM details
GROUP BY commercial_cat, loss_type, reason
WINDOW ranking AS (PARTITION BY commercial_cat, loss_type ORDER BY sum(n) DESC, reason)
