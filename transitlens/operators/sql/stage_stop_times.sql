SELECT trip_id, stop_id, CAST(stop_sequence AS BIGINT) AS stop_sequence, arrival_time, departure_time,
       CAST(shape_dist_traveled AS DOUBLE) AS shape_dist_traveled
FROM gtfs_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
