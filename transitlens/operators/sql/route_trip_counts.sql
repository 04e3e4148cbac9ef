SELECT route_short_name, route_long_name, route_type, count(DISTINCT trip_id) AS total_trips
FROM trip_dim WHERE route_short_name IS NOT NULL
GROUP BY route_short_name, route_long_name, route_type
