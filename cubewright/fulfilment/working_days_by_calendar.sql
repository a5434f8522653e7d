WITH calendars AS (
    SELECT weekend,
           skip_holidays,
           day,
           count(*) FILTER (NOT contains(off, dayname(day)) AND NOT (skip_holidays AND is_holiday))
               OVER (PARTITION BY weekend, skip_holidays ORDER BY day) AS work_no
    FROM ({{day_numbers}}),
         (
             VALUES ('fri_sat', 'Friday Saturday'), ('sat_sun', 'Saturday Sunday'),
                    ('fri', 'Friday'), ('none', '')
         ) weekends (weekend, off),
         (VALUES (true), (false)) choices (skip_holidays)
)
SELECT created.weekend,
       created.skip_holidays,
       (delivered.work_no - created.work_no)::INTEGER AS lead_days,
       count(*) AS item_count
FROM ({{latest_items}})
JOIN calendars created ON created.day = item_created_at_dt
JOIN calendars delivered
    ON delivered.day = last_del_status_dt
    AND delivered.weekend = created.weekend
    AND delivered.skip_holidays = created.skip_holidays
GROUP BY ALL
