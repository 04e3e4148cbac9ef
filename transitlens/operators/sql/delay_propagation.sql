SELECT route_short_name, stop_sequence, stop_name,
       count(DISTINCT CASE WHEN start_date IS NOT NULL THEN (start_date, trip_id) END) AS total_trips_analyzed,
       (CAST(sign(sum(delay_minutes)) * ((200 * abs(CAST(sum(delay_minutes) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) AS DOUBLE) / 100) AS avg_delay_mins,
       (CAST(sign(sum(delay_added_minutes)) * ((200 * abs(CAST(sum(delay_added_minutes) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) AS DOUBLE) / 100) AS delay_added_mins,
       max(trip_update_timestamp) AS data_as_of
FROM trip_delay_steps GROUP BY route_short_name, stop_sequence, stop_name
