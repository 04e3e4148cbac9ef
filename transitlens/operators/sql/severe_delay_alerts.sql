SELECT start_date, trip_id, trip_update_timestamp AS raised_at, delay_minutes, stop_sequence
FROM (SELECT l.start_date, l.trip_id, l.trip_update_timestamp, l.stop_sequence,
             CAST(floor((epoch_us(timezone('Australia/Adelaide', l.arrival_time)) - epoch_us(CAST(l.start_date AS TIMESTAMP))) / 60000000.0)
                  - floor(e.scheduled_arrival_seconds / 60.0) AS BIGINT) AS delay_minutes
      FROM rt_log_typed l JOIN stop_event_fact e ON e.trip_id = l.trip_id AND e.stop_sequence = l.stop_sequence AND e.stop_id = l.stop_id)
WHERE delay_minutes >= 10 AND trip_update_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start_date, trip_id ORDER BY trip_update_timestamp, delay_minutes DESC, stop_sequence) = 1
