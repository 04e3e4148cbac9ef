SELECT "check", violations, violations = 0 AS passed FROM (SELECT 'unique:route_dim.route_id' AS "check", count(route_id) - count(DISTINCT route_id) AS violations FROM route_dim UNION ALL SELECT 'unique:shape_dim.shape_id' AS "check", count(shape_id) - count(DISTINCT shape_id) AS violations FROM shape_dim UNION ALL SELECT 'unique:stop_dim.stop_id' AS "check", count(stop_id) - count(DISTINCT stop_id) AS violations FROM stop_dim UNION ALL SELECT 'unique:trip_dim.trip_id' AS "check", count(trip_id) - count(DISTINCT trip_id) AS violations FROM trip_dim UNION ALL SELECT 'unique:zone_service.lga_name' AS "check", count(lga_name) - count(DISTINCT lga_name) AS violations FROM zone_service)
