SELECT u.ingested_date, u.fetched_date, u.entity_id, u.trip_id, u.route_id, u.direction_id, u.feed_timestamp, u.start_date,
       u.schedule_relationship, u.vehicle_id, u.vehicle_label, u.trip_update_timestamp, u.stop_sequence, u.stop_id,
       u.arrival_time AS actual_arrival_time, e.route_short_name, e.route_type, e.route_type_name, e.stop_name,
       e.scheduled_arrival_seconds,
       CAST(u.start_date AS TIMESTAMP) + to_seconds(e.scheduled_arrival_seconds) AS scheduled_arrival_datetime,
       CAST(floor((epoch_us(timezone('Australia/Adelaide', u.arrival_time)) - epoch_us(CAST(u.start_date AS TIMESTAMP))) / 60000000.0)
            - floor(e.scheduled_arrival_seconds / 60.0) AS BIGINT) AS delay_minutes
FROM (SELECT * FROM latest_stop_updates WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL) u
LEFT JOIN stop_event_fact e ON u.trip_id = e.trip_id AND u.stop_sequence = e.stop_sequence AND u.stop_id = e.stop_id
