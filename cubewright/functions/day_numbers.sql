-- Every date with the weekdays (week_no) and working days (work_no) up to it, counted one by one.
SELECT day,
       is_weekday AND NOT is_holiday AS is_working,
       is_holiday,
       (count(*) FILTER (is_weekday) OVER (ORDER BY day))::INTEGER AS week_no,
       (count(*) FILTER (is_weekday AND NOT is_holiday) OVER (ORDER BY day))::INTEGER AS work_no
FROM (
    SELECT range::DATE AS day,
           dayname(day) NOT IN ('Friday', 'Saturday') AS is_weekday,
           EXISTS (SELECT 1 FROM holidays WHERE holiday_date = range::DATE) AS is_holiday
    FROM range(DATE '1950-01-01', DATE '2050-01-01', INTERVAL 1 DAY)
)
