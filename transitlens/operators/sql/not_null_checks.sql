SELECT "check", violations, violations = 0 AS passed FROM (SELECT 'not_null:route_dim.route_id' AS "check", count(*) FILTER (WHERE route_id IS NULL) AS violations FROM route_dim UNION ALL SELECT 'not_null:shape_dim.shape_id' AS "check", count(*) FILTER (WHERE shape_id IS NULL) AS violations FROM shape_dim UNION ALL SELECT 'not_null:stop_dim.stop_id' AS "check", count(*) FILTER (WHERE stop_id IS NULL) AS violations FROM stop_dim UNION ALL SELECT 'not_null:trip_dim.trip_id' AS "check", count(*) FILTER (WHERE trip_id IS NULL) AS violations FROM trip_dim UNION ALL SELECT 'not_null:zone_service.lga_name' AS "check", count(*) FILTER (WHERE lga_name IS NULL) AS violations FROM zone_service UNION ALL SELECT 'not_null:stop_event_fact.trip_id' AS "check", count(*) FILTER (WHERE trip_id IS NULL) AS violations FROM stop_event_fact UNION ALL SELECT 'not_null:stop_event_fact.stop_id' AS "check", count(*) FILTER (WHERE stop_id IS NULL) AS violations FROM stop_event_fact UNION ALL SELECT 'not_null:stop_event_fact.stop_sequence' AS "check", count(*) FILTER (WHERE stop_sequence IS NULL) AS violations FROM stop_event_fact)
