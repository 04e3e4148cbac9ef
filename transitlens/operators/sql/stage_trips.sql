SELECT trip_id, route_id, service_id, trip_headsign, trip_short_name, direction_id, block_id, shape_id, wheelchair_accessible
FROM gtfs_trips WHERE trip_id IS NOT NULL
