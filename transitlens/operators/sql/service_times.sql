SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time, scheduled_arrival_seconds,
       scheduled_departure_seconds, departure_hour, departure_time_bucket
FROM timed_stop_times
