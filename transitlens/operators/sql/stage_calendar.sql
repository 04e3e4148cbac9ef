SELECT service_id,
       CAST(monday AS BIGINT) AS monday, CAST(tuesday AS BIGINT) AS tuesday, CAST(wednesday AS BIGINT) AS wednesday,
       CAST(thursday AS BIGINT) AS thursday, CAST(friday AS BIGINT) AS friday, CAST(saturday AS BIGINT) AS saturday,
       CAST(sunday AS BIGINT) AS sunday, CAST(start_date AS BIGINT) AS start_date, CAST(end_date AS BIGINT) AS end_date,
       CAST(monday AS BIGINT) + CAST(tuesday AS BIGINT) + CAST(wednesday AS BIGINT) + CAST(thursday AS BIGINT) + CAST(friday AS BIGINT) AS weekdays_count,
       CAST(saturday AS BIGINT) + CAST(sunday AS BIGINT) AS weekends_count
FROM gtfs_calendar WHERE service_id IS NOT NULL
