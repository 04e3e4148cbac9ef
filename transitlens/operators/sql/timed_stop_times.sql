SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time,
       CASE WHEN regexp_full_match(arrival_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(arrival_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(arrival_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(arrival_time, ':', 3) AS BIGINT) END AS scheduled_arrival_seconds,
       CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(departure_time, ':', 2) AS BIGINT) * 60 + CAST(split_part(departure_time, ':', 3) AS BIGINT) END AS scheduled_departure_seconds,
       CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) % 24 END AS departure_hour,
       CASE WHEN CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) % 24 END BETWEEN 7 AND 9 THEN 'AM Peak (7-9h)'
            WHEN CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) % 24 END BETWEEN 10 AND 15 THEN 'Mid Day (10-15h)'
            WHEN CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) % 24 END BETWEEN 16 AND 18 THEN 'PM Peak (16-18h)'
            WHEN CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN CAST(split_part(departure_time, ':', 1) AS BIGINT) % 24 END IS NOT NULL THEN 'Off Peak' END AS departure_time_bucket,
       shape_dist_traveled
FROM stage_stop_times
