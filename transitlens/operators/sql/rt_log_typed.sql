SELECT ingested_date, coalesce(fetched_date, ingested_date) AS fetched_date, coalesce(fetched_at, ingested_at) AS fetched_at,
       entity_id, trip_id, route_id, direction_id, feed_timestamp, CAST(start_date AS DATE) AS start_date,
       schedule_relationship, vehicle_id, vehicle_label, trip_update_timestamp, stop_sequence, stop_id, arrival_time
FROM rt_update_log
