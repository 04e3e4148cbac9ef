SELECT stop_id, stop_name, stop_lat, stop_lon, route_type, count(*) AS total_departures
FROM stop_event_fact GROUP BY stop_id, stop_name, stop_lat, stop_lon, route_type
