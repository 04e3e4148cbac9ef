SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
       CAST(strptime(CAST(start_date AS VARCHAR), '%Y%m%d') AS DATE) AS start_date,
       CAST(strptime(CAST(end_date AS VARCHAR), '%Y%m%d') AS DATE) AS end_date,
       weekdays_count, weekends_count,
       CASE WHEN coalesce(weekdays_count > 0, false) AND coalesce(weekends_count > 0, false) THEN 'Daily / Mixed'
            WHEN coalesce(weekdays_count > 0, false) THEN 'Weekday'
            WHEN coalesce(weekends_count > 0, false) THEN 'Weekend' ELSE 'Inactive' END AS service_pattern
FROM stage_calendar
