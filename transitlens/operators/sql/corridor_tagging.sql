SELECT trip_id, from_stop_sequence, from_stop_id, to_stop_id, from_stop_name, to_stop_name, departure_time_bucket,
       segment_distance_km, scheduled_travel_time_seconds, scheduled_speed_kmh,
       CASE WHEN contains(from_stop_name, 'King William') OR contains(to_stop_name, 'King William') THEN 'King William St'
            WHEN contains(from_stop_name, 'Grenfell') OR contains(to_stop_name, 'Grenfell') THEN 'Grenfell St'
            WHEN contains(from_stop_name, 'North Tce') OR contains(to_stop_name, 'North Tce') THEN 'North Tce'
            WHEN contains(from_stop_name, 'Currie') OR contains(to_stop_name, 'Currie') THEN 'Currie St'
            WHEN contains(from_stop_name, 'Victoria Sq') OR contains(to_stop_name, 'Victoria Sq') THEN 'Victoria Sq'
            ELSE 'Other CBD / Non-CBD' END AS corridor_name
FROM route_segments
