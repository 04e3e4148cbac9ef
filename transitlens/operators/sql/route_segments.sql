WITH ordered AS (
  SELECT *, lead(struct_pack(stop_sequence, stop_id, stop_name, stop_lat, stop_lon, lga_name, shape_dist_traveled, scheduled_arrival_seconds))
              OVER (PARTITION BY trip_id ORDER BY stop_sequence ASC NULLS FIRST, stop_id ASC NULLS FIRST, route_id ASC NULLS FIRST, service_id ASC NULLS FIRST, shape_id ASC NULLS FIRST, direction_id ASC NULLS FIRST, route_short_name ASC NULLS FIRST, route_long_name ASC NULLS FIRST, route_type ASC NULLS FIRST, route_type_name ASC NULLS FIRST, agency_id ASC NULLS FIRST, stop_name ASC NULLS FIRST, stop_lat ASC NULLS FIRST, stop_lon ASC NULLS FIRST, lga_name ASC NULLS FIRST, arrival_time ASC NULLS FIRST, departure_time ASC NULLS FIRST, shape_dist_traveled ASC NULLS FIRST) AS nxt
  FROM stop_event_fact)
SELECT trip_id, route_id, service_id, shape_id, direction_id, route_short_name, route_long_name, route_type, route_type_name, agency_id,
       stop_sequence AS from_stop_sequence, nxt.stop_sequence AS to_stop_sequence,
       stop_id AS from_stop_id, stop_name AS from_stop_name, stop_lat AS from_stop_lat, stop_lon AS from_stop_lon, lga_name AS from_lga_name,
       nxt.stop_id AS to_stop_id, nxt.stop_name AS to_stop_name, nxt.stop_lat AS to_stop_lat, nxt.stop_lon AS to_stop_lon, nxt.lga_name AS to_lga_name,
       scheduled_departure_seconds, nxt.scheduled_arrival_seconds AS scheduled_arrival_seconds,
       departure_hour, departure_time_bucket,
       shape_dist_traveled AS from_shape_dist_traveled, nxt.shape_dist_traveled AS to_shape_dist_traveled,
       nxt.shape_dist_traveled - shape_dist_traveled AS segment_distance_km,
       nxt.scheduled_arrival_seconds - scheduled_departure_seconds AS scheduled_travel_time_seconds,
       CASE WHEN nxt.scheduled_arrival_seconds - scheduled_departure_seconds <> 0
            THEN (nxt.shape_dist_traveled - shape_dist_traveled) / CAST(nxt.scheduled_arrival_seconds - scheduled_departure_seconds AS DOUBLE) * 3600 END AS scheduled_speed_kmh
FROM ordered
WHERE nxt IS NOT NULL AND coalesce(nxt.stop_id <> stop_id, false) AND coalesce(nxt.shape_dist_traveled > shape_dist_traveled, false)
