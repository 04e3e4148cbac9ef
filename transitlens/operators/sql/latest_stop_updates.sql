SELECT ingested_date, fetched_date, entity_id, trip_id, route_id, direction_id, feed_timestamp, start_date,
       schedule_relationship, vehicle_id, vehicle_label, trip_update_timestamp, stop_sequence, stop_id, arrival_time
FROM (SELECT *, row_number() OVER (PARTITION BY start_date, trip_id, stop_sequence, stop_id
        ORDER BY trip_update_timestamp DESC NULLS LAST, feed_timestamp DESC NULLS LAST, fetched_at DESC NULLS LAST,
                 ingested_date DESC NULLS LAST, fetched_date DESC NULLS LAST, entity_id DESC NULLS LAST, route_id DESC NULLS LAST,
                 direction_id DESC NULLS LAST, schedule_relationship DESC NULLS LAST, vehicle_id DESC NULLS LAST,
                 vehicle_label DESC NULLS LAST, arrival_time DESC NULLS LAST) AS rn
      FROM rt_log_window) WHERE rn = 1
