-- The rates by which sellers are segmented.
SELECT seller_key,
       count(last_can_status_dt) / count(*) AS cancel_rate,
       count(last_being_returned_dt) / count(*) AS return_rate,
       count(*) FILTER (last_ready_to_ship_dt > last_confirm_status_dt + 7) / count(*) AS slow_rate
FROM ({{latest_items}})
WHERE seller_key IS NOT NULL
GROUP BY seller_key
HAVING count(*) >= 20
