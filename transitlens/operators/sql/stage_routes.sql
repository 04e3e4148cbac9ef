SELECT route_id, route_short_name, route_long_name, route_desc, CAST(route_type AS BIGINT) AS route_type, agency_id
FROM gtfs_routes WHERE route_id IS NOT NULL
